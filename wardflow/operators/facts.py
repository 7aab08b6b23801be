"""Fact tables and patient-level reports over the current state of the logs.

Each fact holds one row per live key: the change log is reduced to the latest
change per key (delete markers win), then shaped.  Patient-level reports
aggregate every child table per patient first and join the small aggregates,
so no charge is repeated by sibling rows and no join multiplies rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions import dates
from wardflow.functions.text import norm_lower, norm_upper
from wardflow.operators.changes import current_state
from wardflow.operators.staging import (
    VITAL_COLUMNS, bp_status, is_abnormal, length_of_stay, temp_status, treatment_days,
)
from wardflow.schemas import LOG_KEYS


def live(raw: DataFrame, log_name: str, columns: list[str] | None = None) -> DataFrame:
    """Current state of a change log by its key, optionally carrying only ``columns``."""
    return current_state(raw, LOG_KEYS[log_name], columns)


#: Raw patient columns the patient fact is shaped from.
PATIENT_FACT_INPUTS = ["first_name", "last_name", "date_of_birth", "gender", "state", "email", "phone"]


def age_group(age: Column) -> Column:
    """Pediatric under 18, Adult 18 to 64, else Senior (unknown ages included)."""
    return (F.when(age < 18, F.lit("Pediatric")).when(age <= 64, F.lit("Adult"))
            .otherwise(F.lit("Senior")))


def patients_fact(raw_patients: DataFrame, as_of: str) -> DataFrame:
    """Fact rows from the change log: current state, then :func:`shape_patients_fact`."""
    return shape_patients_fact(live(raw_patients, "raw_patients", PATIENT_FACT_INPUTS), as_of)


def shape_patients_fact(cur: DataFrame, as_of: str) -> DataFrame:
    """Live patients with normalised names, age and age group; no SSN or address."""
    age = dates.age_at(F.col("date_of_birth"), as_of)
    return cur.select(
        "patient_id",
        norm_upper(F.col("first_name")).alias("first_name"),
        norm_upper(F.col("last_name")).alias("last_name"),
        "date_of_birth",
        age.alias("current_age"),
        age_group(age).alias("age_group"),
        F.upper("gender").alias("gender"),
        F.upper("state").alias("state"),
        norm_lower(F.col("email")).alias("email"),
        "phone",
        dates.ts(as_of).alias("created_at"))


def encounters_fact(raw_encounters: DataFrame, as_of: str) -> DataFrame:
    """Fact rows from the change log: current state, then :func:`shape_encounters_fact`."""
    return shape_encounters_fact(live(raw_encounters, "raw_encounters"), as_of)


def shape_encounters_fact(cur: DataFrame, as_of: str) -> DataFrame:
    """Live encounters with calendar parts and length of stay."""
    d = F.col("encounter_date")
    return cur.select(
        "encounter_id", "patient_id", "encounter_type", "encounter_date",
        F.year(d).alias("encounter_year"), F.quarter(d).alias("encounter_quarter"),
        F.month(d).alias("encounter_month"), dates.day_of_week_sunday0(d).alias("encounter_day_of_week"),
        "facility_id", "provider_id", "primary_diagnosis_code", "encounter_status", "admission_date",
        "discharge_date",
        length_of_stay(F.col("admission_date"), F.col("discharge_date")).alias("length_of_stay_days"),
        "total_charges", dates.ts(as_of).alias("created_at"))


def prescriptions_fact(raw_prescriptions: DataFrame, as_of: str) -> DataFrame:
    """Fact rows from the change log: current state, then :func:`shape_prescriptions_fact`."""
    return shape_prescriptions_fact(live(raw_prescriptions, "raw_prescriptions"), as_of)


def shape_prescriptions_fact(cur: DataFrame, as_of: str) -> DataFrame:
    """Live prescriptions with normalised medication name and duration."""
    return cur.select(
        "prescription_id", "patient_id", "encounter_id",
        norm_upper(F.col("medication_name")).alias("medication_name"),
        "medication_code", "dosage", "frequency", "start_date", "end_date",
        treatment_days(F.col("start_date"), F.col("end_date")).alias("treatment_duration_days"),
        "prescribing_provider_id", "pharmacy_id", "refills_remaining", "status",
        dates.ts(as_of).alias("created_at"))


def lab_results_fact(raw_lab_results: DataFrame, as_of: str) -> DataFrame:
    """Fact rows from the change log: current state, then :func:`shape_lab_results_fact`."""
    return shape_lab_results_fact(live(raw_lab_results, "raw_lab_results"), as_of)


def shape_lab_results_fact(cur: DataFrame, as_of: str) -> DataFrame:
    """Live results with normalised test name, abnormal mark, result year and quarter."""
    return cur.select(
        "lab_result_id", "patient_id", "encounter_id",
        norm_upper(F.col("test_name")).alias("test_name"),
        "test_code", "result_value", "result_unit", "reference_range", "abnormal_flag",
        is_abnormal(F.col("abnormal_flag")).alias("is_abnormal"),
        "result_date", F.year("result_date").alias("result_year"), F.quarter("result_date").alias("result_quarter"),
        "ordering_provider_id", "lab_facility_id", dates.ts(as_of).alias("created_at"))


BMI_BANDS = ((18.5, "Underweight"), (25.0, "Normal"), (30.0, "Overweight"))


def bmi_category(bmi: Column, compat: bool = False) -> Column:
    """Half-open BMI bands; NULL stays NULL.

    ``compat=True`` keeps the closed ranges 18.5-24.9 and 25-29.9 of the
    original report, where 24.91-24.99, 29.91-29.99 and NULL fall to Obese.
    """
    if compat:
        return (F.when(bmi < 18.5, F.lit("Underweight"))
                .when(bmi.between(18.5, 24.9), F.lit("Normal"))
                .when(bmi.between(25.0, 29.9), F.lit("Overweight"))
                .otherwise(F.lit("Obese")))
    expr = F.when(bmi.isNull(), F.lit(None).cast("string"))
    for upper, label in BMI_BANDS:
        expr = expr.when(bmi < F.lit(upper), F.lit(label))
    return expr.otherwise(F.lit("Obese"))


def vital_signs_fact(raw_vital_signs: DataFrame, as_of: str, compat: bool = False) -> DataFrame:
    """Fact rows from the change log: current state, then :func:`shape_vital_signs_fact`."""
    return shape_vital_signs_fact(live(raw_vital_signs, "raw_vital_signs"), as_of, compat)


def shape_vital_signs_fact(cur: DataFrame, as_of: str, compat: bool = False) -> DataFrame:
    """Live measurements with blood pressure, temperature and BMI classes."""
    return cur.select(
        *VITAL_COLUMNS,
        bp_status(F.col("blood_pressure_systolic"), F.col("blood_pressure_diastolic")).alias("bp_status"),
        temp_status(F.col("temperature")).alias("temp_status"),
        bmi_category(F.col("bmi"), compat).alias("bmi_category"),
        dates.ts(as_of).alias("created_at"))


#: Shaping of already-resolved current-state rows into each fact.
FACT_SHAPERS = {
    "patients_fact": ("raw_patients", shape_patients_fact),
    "encounters_fact": ("raw_encounters", shape_encounters_fact),
    "prescriptions_fact": ("raw_prescriptions", shape_prescriptions_fact),
    "lab_results_fact": ("raw_lab_results", shape_lab_results_fact),
    "vital_signs_fact": ("raw_vital_signs", shape_vital_signs_fact),
}

FACT_BUILDERS = {
    "patients_fact": ("raw_patients", patients_fact),
    "encounters_fact": ("raw_encounters", encounters_fact),
    "prescriptions_fact": ("raw_prescriptions", prescriptions_fact),
    "lab_results_fact": ("raw_lab_results", lab_results_fact),
    "vital_signs_fact": ("raw_vital_signs", vital_signs_fact),
}


def exact_mean(c: Column, scale: int = 0) -> Column:
    """Mean of a decimal column with ``scale`` digits: exact sum, divided once as double.

    The sum is taken exactly and divided in units of the last digit,
    ``unscaled sum / (count * 10^scale)``, so the only rounding is the final
    division.
    """
    factor = 10 ** scale
    unscaled = F.sum(c) * F.lit(factor) if scale else F.sum(c)
    return (unscaled.cast("double") / (F.count(c) * F.lit(float(factor)))).cast("double")


def _child_counts(df: DataFrame, name: str, *extra: Column) -> DataFrame:
    return df.groupBy("patient_id").agg(F.count(F.lit(1)).alias(name), *extra)


def patient_summary(raw_patients: DataFrame, raw_encounters: DataFrame, raw_prescriptions: DataFrame,
                    raw_lab_results: DataFrame, as_of: str, compat: bool = False) -> DataFrame:
    """Per live patient: demographics, age, child counts, last encounter, lifetime charges.

    Charges are summed per patient before any join, each encounter once.
    ``compat=True`` reproduces the original report, whose sibling joins
    repeated each charge once per prescription and lab of the patient.
    """
    p = live(raw_patients, "raw_patients", ["first_name", "last_name", "date_of_birth", "gender", "state"])
    return summarize_patients(p, live(raw_encounters, "raw_encounters", ["patient_id", "encounter_date", "total_charges"]),
                              live(raw_prescriptions, "raw_prescriptions", ["patient_id"]),
                              live(raw_lab_results, "raw_lab_results", ["patient_id"]), as_of, compat)


def summarize_patients(p: DataFrame, enc: DataFrame, rx: DataFrame, labs: DataFrame, as_of: str,
                       compat: bool = False, updated_at: Column | None = None) -> DataFrame:
    """:func:`patient_summary` over current-state tables."""
    e = _child_counts(enc, "total_encounters", F.max("encounter_date").alias("last_encounter_date"),
                      F.sum("total_charges").alias("lifetime_charges"))
    r = _child_counts(rx, "total_prescriptions")
    lab = _child_counts(labs, "total_lab_results")
    j = p.join(e, "patient_id", "left").join(r, "patient_id", "left").join(lab, "patient_id", "left")
    charges = F.col("lifetime_charges")
    if compat:
        charges = (charges * F.greatest(F.coalesce("total_prescriptions", F.lit(0)), F.lit(1))
                   * F.greatest(F.coalesce("total_lab_results", F.lit(0)), F.lit(1)))
    return j.select(
        "patient_id",
        norm_upper(F.col("first_name")).alias("first_name"),
        norm_upper(F.col("last_name")).alias("last_name"),
        "date_of_birth",
        dates.age_at(F.col("date_of_birth"), as_of).alias("age"),
        F.upper("gender").alias("gender"),
        F.upper("state").alias("state"),
        F.coalesce("total_encounters", F.lit(0)).cast("bigint").alias("total_encounters"),
        F.coalesce("total_prescriptions", F.lit(0)).cast("bigint").alias("total_prescriptions"),
        F.coalesce("total_lab_results", F.lit(0)).cast("bigint").alias("total_lab_results"),
        "last_encounter_date",
        charges.cast("decimal(28,2)").alias("lifetime_charges"),
        (updated_at if updated_at is not None else dates.ts(as_of)).alias("summary_updated_at"))


def patient_360(raw_patients: DataFrame, raw_encounters: DataFrame, raw_prescriptions: DataFrame,
                raw_lab_results: DataFrame, raw_vital_signs: DataFrame, as_of: str) -> DataFrame:
    """One wide row per live patient with encounter, prescription, lab and vital aggregates."""
    pf = shape_patients_fact(live(raw_patients, "raw_patients", PATIENT_FACT_INPUTS), as_of)
    since = dates.midnight_minus(as_of, years=1)
    enc = live(raw_encounters, "raw_encounters", ["patient_id", "encounter_date", "total_charges"])
    e = _child_counts(enc, "total_encounters",
                      F.count_if(F.col("encounter_date") >= since).alias("encounters_last_year"),
                      F.max("encounter_date").alias("last_encounter_date"),
                      F.sum("total_charges").alias("lifetime_total_charges"))
    r = _child_counts(live(raw_prescriptions, "raw_prescriptions", ["patient_id"]), "total_prescriptions")
    lab = _child_counts(live(raw_lab_results, "raw_lab_results", ["patient_id", "abnormal_flag"]), "total_lab_tests",
                        F.count_if(is_abnormal(F.col("abnormal_flag"))).alias("abnormal_lab_tests"))
    v = live(raw_vital_signs, "raw_vital_signs",
             ["patient_id", "bmi", "blood_pressure_systolic", "blood_pressure_diastolic"]).groupBy("patient_id").agg(
        exact_mean(F.col("bmi"), 2).alias("avg_bmi"),
        exact_mean(F.col("blood_pressure_systolic")).alias("avg_systolic_bp"),
        exact_mean(F.col("blood_pressure_diastolic")).alias("avg_diastolic_bp"))
    j = (pf.join(e, "patient_id", "left").join(r, "patient_id", "left")
         .join(lab, "patient_id", "left").join(v, "patient_id", "left"))
    zero = F.lit(0)
    return j.select(
        "patient_id", "first_name", "last_name", "current_age", "age_group", "gender", "state",
        F.coalesce("total_encounters", zero).cast("bigint").alias("total_encounters"),
        F.coalesce("encounters_last_year", zero).cast("bigint").alias("encounters_last_year"),
        "last_encounter_date",
        F.col("lifetime_total_charges").cast("decimal(28,2)").alias("lifetime_total_charges"),
        F.coalesce("total_prescriptions", zero).cast("bigint").alias("total_prescriptions"),
        F.coalesce("total_lab_tests", zero).cast("bigint").alias("total_lab_tests"),
        F.coalesce("abnormal_lab_tests", zero).cast("bigint").alias("abnormal_lab_tests"),
        "avg_bmi", "avg_systolic_bp", "avg_diastolic_bp")


#: Risk rules in report order: label, column, and the threshold it must pass.
RISK_RULES = (
    ("Multiple abnormal lab results", "abnormal_lab_tests", ">=", 5),
    ("High systolic pressure", "avg_systolic_bp", ">", 140),
    ("High diastolic pressure", "avg_diastolic_bp", ">", 90),
    ("High BMI", "avg_bmi", ">", 30),
)


def _rule(column: str, op: str, threshold: float) -> Column:
    c = F.col(column)
    return c >= threshold if op == ">=" else c > threshold


def high_risk_patients(p360: DataFrame, compat: bool = False) -> DataFrame:
    """Patients meeting any risk rule, with the labels of the rules that fired.

    ``compat=True`` labels every row "Multiple abnormal lab results", as the
    original report did whichever rule fired.
    """
    fired = [F.coalesce(_rule(c, op, t), F.lit(False)) for _, c, op, t in RISK_RULES]
    any_rule = fired[0]
    for f in fired[1:]:
        any_rule = any_rule | f
    if compat:
        label = F.lit(RISK_RULES[0][0])
    else:
        label = F.concat_ws(", ", *[F.when(f, F.lit(rule[0])) for rule, f in zip(RISK_RULES, fired)])
    return p360.filter(any_rule).withColumn("risk_factor", label)


def monthly_encounter_metrics(enc_fact: DataFrame) -> DataFrame:
    """Volume, distinct patients, mean stay and charges per month and encounter type."""
    out = enc_fact.groupBy("encounter_year", "encounter_quarter", "encounter_month", "encounter_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_encounters"),
        F.count_distinct("patient_id").cast("bigint").alias("unique_patients"),
        F.avg("length_of_stay_days").cast("double").alias("avg_length_of_stay"),
        F.sum("total_charges").cast("decimal(28,2)").alias("total_charges"),
        exact_mean(F.col("total_charges")).alias("avg_charges_per_encounter"))
    return out.orderBy(F.col("encounter_year").desc(), F.col("encounter_quarter").desc(),
                       F.col("encounter_month").desc(), F.col("encounter_type").asc_nulls_last())


def top_medications(rx_fact: DataFrame, k: int = 100, status: str = "ACTIVE") -> DataFrame:
    """The ``k`` most prescribed active medications."""
    out = rx_fact.filter(F.col("status") == F.lit(status)).groupBy("medication_name", "medication_code").agg(
        F.count_distinct("patient_id").cast("bigint").alias("unique_patients"),
        F.count(F.lit(1)).cast("bigint").alias("total_prescriptions"),
        F.avg("treatment_duration_days").cast("double").alias("avg_treatment_days"))
    return out.orderBy(F.col("total_prescriptions").desc(), F.col("medication_name").asc_nulls_last(),
                       F.col("medication_code").asc_nulls_last()).limit(k)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One ``(table_name, row_count)`` row per table, every stored copy counted."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def monthly_vital_status(vitals_fact: DataFrame) -> DataFrame:
    """Measurements per calendar month by blood pressure and temperature class."""
    d = F.col("measurement_date")
    return vitals_fact.groupBy(F.year(d).alias("measurement_year"), F.month(d).alias("measurement_month"),
                               "bp_status", "temp_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("measurements"),
        F.count_distinct("patient_id").cast("bigint").alias("patients"))
