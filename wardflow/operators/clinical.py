"""Clinical reports over the curated layer.

Curated patient and encounter ids are unique, so joins to those tables need
no deduplication; lab rows can be delivered twice and are deduplicated on
the lab id wherever they are counted.

Dashboards (patient header, recent encounters, recent labs), the diabetes and
trial cohorts, critical lab alerts, emergency census, provider performance,
disease prevalence, 30-day readmissions and lab turnaround.  Soft-deleted rows
count unless a report says otherwise.  Children are aggregated per patient
before they meet the patient table, and per-patient top-k lists are limited
inside each task before the shuffle, so a very busy patient never lands whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions import dates
from wardflow.functions.text import full_name, plain_number


def _restrict(df: DataFrame, ids: DataFrame | None, key: str = "patient_id") -> DataFrame:
    return df if ids is None else df.join(ids.select(key).distinct(), key, "left_semi")


def patient_dashboard(patients: DataFrame, encounters: DataFrame, labs: DataFrame,
                      as_of: str, ids: DataFrame | None = None) -> DataFrame:
    """Dashboard header per requested patient (all patients when ``ids`` is None)."""
    today = dates.as_of_date(as_of)
    enc = _restrict(encounters, ids).groupBy("patient_id").agg(
        F.count("encounter_id").alias("total_encounters"),
        F.max("encounter_date").alias("last_visit_date"))
    lab = _restrict(labs, ids).groupBy("patient_id").agg(
        F.count_distinct("lab_result_id").alias("total_lab_tests"))
    p = _restrict(patients, ids)
    return (
        p.join(enc, "patient_id", "left").join(lab, "patient_id", "left")
        .select(
            "patient_id",
            full_name(F.col("first_name"), F.col("last_name")).alias("patient_name"),
            "date_of_birth",
            dates.age_at(F.col("date_of_birth"), as_of).alias("age"),
            "gender",
            F.coalesce("total_encounters", F.lit(0)).cast("bigint").alias("total_encounters"),
            F.coalesce("total_lab_tests", F.lit(0)).cast("bigint").alias("total_lab_tests"),
            "last_visit_date",
            F.datediff(today, F.to_date("last_visit_date")).alias("days_since_last_visit"),
        )
    )


def recent_encounters(patients: DataFrame, encounters: DataFrame, k: int = 10,
                      ids: DataFrame | None = None) -> DataFrame:
    """The ``k`` latest encounters of each requested patient."""
    w = Window.partitionBy("patient_id").orderBy(F.col("encounter_date").desc(), F.col("encounter_id").asc())
    top = (_restrict(encounters, ids)
           .withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k))
    known = _restrict(patients, ids).select("patient_id")
    return top.join(known, "patient_id", "left_semi").select(
        "patient_id", "encounter_id", "encounter_type", "encounter_date", "chief_complaint",
        "diagnosis_code", "diagnosis_description", "status")


RESULT_STATUS = {"HIGH": "Above Normal", "LOW": "Below Normal", "CRITICAL": "Critical"}


def result_status(flag) -> F.Column:
    """Plain-language label of a lab flag; anything else, NULL included, is Normal."""
    expr = F.lit("Normal")
    for code, label in reversed(list(RESULT_STATUS.items())):
        expr = F.when(flag == F.lit(code), F.lit(label)).otherwise(expr)
    return expr


def recent_labs(patients: DataFrame, labs: DataFrame, k: int = 20,
                ids: DataFrame | None = None) -> DataFrame:
    """The ``k`` latest lab results of each requested patient, copies once.

    Identical copies share a dense rank, so the per-task group limit keeps
    them together; they are dropped after the limit, on at most ``k``
    results per patient, by comparing each row with the previous one.
    """
    w = Window.partitionBy("patient_id").orderBy(F.col("test_date").desc(), F.col("lab_result_id").asc())
    ranked = _restrict(labs, ids).withColumn("_rk", F.dense_rank().over(w)).filter(F.col("_rk") <= k)
    # Copies sit next to each other in the window order; a second pass over the
    # same order keeps the first of each, without another shuffle.
    top = (ranked.withColumn("_prev", F.lag("lab_result_id").over(w))
           .filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("lab_result_id"))))
    known = _restrict(patients, ids).select("patient_id")
    return top.join(known, "patient_id", "left_semi").select(
        "patient_id", "lab_result_id", "test_date", "test_name", "result_value", "result_unit",
        "reference_range", "abnormal_flag", result_status(F.col("abnormal_flag")).alias("result_status"))


def diabetes_cohort(patients: DataFrame, encounters: DataFrame, labs: DataFrame, as_of: str,
                    threshold: float = 7.0, k: int = 100, code_prefix: str = "E11",
                    years: int = 2) -> DataFrame:
    """Patients with recent type 2 diabetes visits and mean HbA1c above ``threshold``."""
    since = dates.midnight_minus(as_of, years=years)
    qual = encounters.filter(F.col("diagnosis_code").startswith(code_prefix) & (F.col("encounter_date") >= since)) \
        .select("encounter_id", "patient_id", "encounter_date")
    per_patient = qual.groupBy("patient_id").agg(
        F.count_distinct("encounter_id").alias("encounter_count"),
        F.max("encounter_date").alias("last_visit"))
    hba1c = (labs.filter(F.col("test_code") == F.lit("HBA1C"))
             .select("lab_result_id", "encounter_id", plain_number(F.col("result_value")).alias("v"))
             .filter(F.col("v").isNotNull())
             .dropDuplicates(["lab_result_id"]))
    means = (hba1c.join(qual.select("encounter_id", "patient_id"), "encounter_id")
             .groupBy("patient_id").agg(F.sum(F.col("v").try_cast("decimal(28,8)")).alias("_sum"), F.count("v").alias("_n"))
             # Exact sums, so that a mean of just the threshold is not above it in any row order.
             .filter(F.col("_sum") > F.lit(threshold).cast("decimal(10,4)") * F.col("_n"))
             .select("patient_id", (F.col("_sum").cast("double") / F.col("_n")).alias("avg_hba1c")))
    out = (per_patient.join(means, "patient_id")
           .join(patients.select("patient_id", "first_name", "last_name", "date_of_birth", "gender"), "patient_id"))
    return out.select(
        "patient_id",
        full_name(F.col("first_name"), F.col("last_name")).alias("patient_name"),
        dates.age_at(F.col("date_of_birth"), as_of).alias("age"),
        "gender",
        F.col("encounter_count").cast("bigint"),
        F.col("avg_hba1c").cast("double"),
        "last_visit",
    ).orderBy(F.col("avg_hba1c").desc(), F.col("patient_id").asc()).limit(k)


def critical_lab_alerts(labs: DataFrame, patients: DataFrame, as_of: str, k: int | None = None,
                        hours: int = 24) -> DataFrame:
    """Critical results of the last ``hours`` hours with the patient's contact."""
    recent = (labs.filter((F.col("abnormal_flag") == F.lit("CRITICAL"))
                          & (F.col("test_date") >= dates.minus(as_of, hours=hours)))
              .dropDuplicates(["lab_result_id"]))
    out = recent.join(patients.select("patient_id", "first_name", "last_name", "phone"), "patient_id").select(
        "patient_id",
        full_name(F.col("first_name"), F.col("last_name")).alias("patient_name"),
        "phone", "lab_result_id", "test_name", "result_value", "result_unit", "reference_range", "test_date",
        dates.hour_diff(F.col("test_date"), dates.ts(as_of)).alias("hours_ago"),
        F.lit("CRITICAL").alias("alert_level"),
    ).orderBy(F.col("test_date").desc(), F.col("lab_result_id").asc())
    return out if k is None else out.limit(k)


def stay_minutes(start, end) -> F.Column:
    """Minutes between two times, each truncated to the minute."""
    return dates.minute_diff(start, end)


def ed_census(encounters: DataFrame, as_of: str, days: int = 1) -> DataFrame:
    """Emergency visits of the last day per arrival hour."""
    ed = encounters.filter((F.col("encounter_type") == F.lit("EMERGENCY"))
                           & (F.col("encounter_date") >= dates.minus(as_of, days=days)))
    return census_by_hour(ed, "hour")


def census_by_hour(ed: DataFrame, hour_col: str) -> DataFrame:
    """Visits, distinct patients and mean stay minutes per hour of ``encounter_date``."""
    stay = F.when(F.col("discharge_date").isNotNull(),
                  stay_minutes(F.col("encounter_date"), F.col("discharge_date")))
    return ed.groupBy(dates.trunc_hour(F.col("encounter_date")).alias(hour_col)).agg(
        F.count(F.lit(1)).cast("bigint").alias("ed_visits"),
        F.count_distinct("patient_id").cast("bigint").alias("unique_patients"),
        F.avg(stay).cast("double").alias("avg_length_of_stay_minutes"),
    )


def daily_bed_census(encounters: DataFrame, as_of: str) -> DataFrame:
    """Inpatient admissions, discharges and occupied beds per facility and day, up to the day of ``as_of``.

    Each stay counts as one arrival and one departure, and a running sum over
    the days gives the occupied beds.  Stays are never joined to the days they
    span: days without arrivals or departures repeat the sum before them.
    Days run from a facility's first stay without gaps.  Deleted stays and
    those that end before they begin are left out; a null facility is one of
    its own.
    """
    today = dates.as_of_date(as_of)
    stays = encounters.filter((F.col("encounter_type") == "INPATIENT") & F.col("deleted_at").isNull()
                              & F.coalesce(F.col("discharge_date") >= F.col("encounter_date"), F.col("discharge_date").isNull()))

    def moves(time: str, arrived: int) -> Column:
        return F.struct(F.to_date(time).alias("day"), F.lit(arrived).alias("arrived"), F.lit(1 - arrived).alias("left"))

    days = stays.select("facility_id", F.explode(F.array(moves("encounter_date", 1), moves("discharge_date", 0))).alias("_m")) \
        .filter(F.col("_m.day") <= today).groupBy("facility_id", F.col("_m.day").alias("day")) \
        .agg(F.sum("_m.arrived").alias("admissions"), F.sum("_m.left").alias("discharges"))
    w = Window.partitionBy("facility_id").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(w), 1), today)
    runs = days.select("*", F.sum(F.col("admissions") - F.col("discharges")).over(w).alias("occupied"), until.alias("until"))
    moved = F.col("census_date") == F.col("day")
    return runs.select("*", F.explode(F.sequence("day", "until")).alias("census_date")).select(
        "facility_id", "census_date", F.when(moved, F.col("admissions")).otherwise(0).alias("admissions"),
        F.when(moved, F.col("discharges")).otherwise(0).alias("discharges"), "occupied")


def provider_performance(encounters: DataFrame, as_of: str, months: int = 3, k: int = 50) -> DataFrame:
    """Providers of the last ``months`` months ranked by distinct patients seen.

    Encounter ids are unique, so encounter and admission counts are plain
    counts and only the patient count needs a distinct aggregate.
    """
    recent = encounters.filter((F.col("encounter_date") >= dates.midnight_minus(as_of, months=months))
                               & F.col("provider_id").isNotNull())
    stay = F.when(F.col("discharge_date").isNotNull(),
                  stay_minutes(F.col("encounter_date"), F.col("discharge_date")))
    out = recent.groupBy("provider_id").agg(
        F.count_distinct("patient_id").cast("bigint").alias("unique_patients_seen"),
        F.count("encounter_id").cast("bigint").alias("total_encounters"),
        F.avg(stay).cast("double").alias("avg_encounter_duration_min"),
        F.count_if(F.col("status") == F.lit("ADMITTED")).cast("bigint").alias("admissions"),
    )
    return out.select(
        "provider_id", "unique_patients_seen", "total_encounters", "avg_encounter_duration_min", "admissions",
        (F.col("admissions") * 100.0 / F.col("total_encounters")).cast("double").alias("admission_rate_pct"),
    ).orderBy(F.col("unique_patients_seen").desc(), F.col("provider_id").asc()).limit(k)


AGE_BANDS = ((18, "0-17"), (45, "18-44"), (65, "45-64"))


def age_band(age) -> F.Column:
    """Prevalence bands; unknown ages fall in 65+."""
    expr = F.lit("65+")
    for upper, label in reversed(AGE_BANDS):
        expr = F.when(age < upper, F.lit(label)).otherwise(expr)
    return expr


CONDITION_PREFIXES = {"diabetes_count": "E11", "hypertension_count": "I10", "copd_count": "J44"}


def disease_prevalence(patients: DataFrame, encounters: DataFrame, as_of: str) -> DataFrame:
    """Live patients by age band and gender with diabetes, hypertension and COPD counts."""
    flags = encounters.groupBy("patient_id").agg(*[
        F.max(F.col("diagnosis_code").startswith(prefix).cast("int")).alias(name)
        for name, prefix in CONDITION_PREFIXES.items()])
    live = patients.filter(F.col("deleted_at").isNull()).select(
        "patient_id", "gender", age_band(dates.age_at(F.col("date_of_birth"), as_of)).alias("age_group"))
    # One row per live patient (patient ids are unique) carrying its condition flags,
    # so counts and flag sums are the distinct counts without expanding rows.
    joined = live.join(flags, "patient_id", "left")
    out = joined.groupBy("age_group", "gender").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_patients"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in CONDITION_PREFIXES])
    return out.select(
        "age_group", "gender", "total_patients", *CONDITION_PREFIXES,
        (F.col("diabetes_count") * 100.0 / F.col("total_patients")).cast("double").alias("diabetes_prevalence_pct"))


def _stays_and_returns(encounters: DataFrame, as_of: str, days: int, months: int) -> tuple[DataFrame, DataFrame]:
    """Recent acute stays and the encounters that may follow them, both with their window bucket ``_b``."""
    width = days + 1
    index = (encounters.filter((F.col("status") == F.lit("DISCHARGED"))
                               & F.col("encounter_type").isin("INPATIENT", "EMERGENCY")
                               & (F.col("discharge_date") >= dates.midnight_minus(as_of, months=months)))
             .select("patient_id",
                     F.col("encounter_id").alias("initial_encounter_id"),
                     F.col("discharge_date").alias("initial_discharge"),
                     F.col("diagnosis_code").alias("initial_diagnosis"),
                     F.unix_date(F.to_date("discharge_date")).alias("_d")))
    index = index.withColumn("_b", F.explode(F.array_distinct(F.array(
        F.floor(F.col("_d") / width), F.floor((F.col("_d") + days) / width)))))
    # A return is later than its discharge, so it lies within the same months.
    ret = encounters.filter(F.col("encounter_date") >= dates.midnight_minus(as_of, months=months)).select(
        "patient_id",
        F.col("encounter_id").alias("readmit_encounter_id"),
        F.col("encounter_date").alias("readmit_date"),
        F.col("diagnosis_code").alias("readmit_diagnosis"),
        F.unix_date(F.to_date("encounter_date")).alias("_r"),
    ).withColumn("_b", F.floor(F.col("_r") / width))
    return index, ret


def readmissions(encounters: DataFrame, patients: DataFrame, as_of: str, days: int = 30,
                 months: int = 6) -> DataFrame:
    """Every encounter within ``days`` calendar days after a recent acute discharge.

    The range join is an equi-join on (patient, window bucket) with the exact
    range as a residual: returns are bucketed by ``days + 1``-day windows and
    each index stay is copied to the one or two buckets its window touches,
    so a patient's comparisons stay within one window however long the
    history.
    """
    index, ret = _stays_and_returns(encounters, as_of, days, months)
    pairs = index.join(ret, ["patient_id", "_b"]).filter(
        (F.col("readmit_date") > F.col("initial_discharge"))
        & (F.col("_r") - F.col("_d") <= days))
    who = patients.select("patient_id", "first_name", "last_name", "date_of_birth")
    return pairs.join(who, "patient_id").select(
        "patient_id",
        full_name(F.col("first_name"), F.col("last_name")).alias("patient_name"),
        dates.age_at(F.col("date_of_birth"), as_of).alias("age"),
        "initial_encounter_id", "initial_discharge", "readmit_encounter_id", "readmit_date",
        (F.col("_r") - F.col("_d")).cast("int").alias("days_to_readmit"),
        "initial_diagnosis", "readmit_diagnosis",
    ).orderBy("days_to_readmit", "initial_encounter_id", "readmit_encounter_id")


def _turnaround_rows(labs: DataFrame, as_of: str, months: int) -> DataFrame:
    return (labs.filter((F.col("test_date") >= dates.midnight_minus(as_of, months=months))
                        & F.col("result_date").isNotNull())
            .select("lab_result_id", "test_name",
                    dates.hour_diff(F.col("test_date"), F.col("result_date")).alias("hours"))
            .distinct())


def _turnaround(rows: DataFrame, median, p95, min_n: int, k: int) -> DataFrame:
    out = rows.groupBy("test_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("test_count"),
        F.avg("hours").cast("double").alias("avg_turnaround_hours"),
        median.cast("double").alias("median_turnaround_hours"),
        p95.cast("double").alias("p95_turnaround_hours"),
        F.count_if(F.col("hours") > 24).cast("bigint").alias("delayed_count"),
    ).filter(F.col("test_count") >= min_n)
    return out.select(
        "test_name", "test_count", "avg_turnaround_hours", "median_turnaround_hours", "p95_turnaround_hours",
        "delayed_count", (F.col("delayed_count") * 100.0 / F.col("test_count")).cast("double").alias("delayed_pct"),
    ).orderBy(F.col("avg_turnaround_hours").desc(), F.col("test_name").asc()).limit(k)


def lab_turnaround(labs: DataFrame, as_of: str, min_n: int = 100, months: int = 3, k: int = 20) -> DataFrame:
    """Turnaround hours per test with exact, interpolated median and p95.

    Hours are whole numbers with few distinct values, so the exact percentile
    keeps a small value-count map per test in every task.
    """
    rows = _turnaround_rows(labs, as_of, months)
    return _turnaround(rows, F.percentile("hours", F.lit(0.5)), F.percentile("hours", F.lit(0.95)), min_n, k)


def lab_turnaround_approx(labs: DataFrame, as_of: str, min_n: int = 100, months: int = 3, k: int = 20,
                          accuracy: int = 10000) -> DataFrame:
    """As :func:`lab_turnaround`, with sketch-based median and p95 (rank error 1/accuracy)."""
    rows = _turnaround_rows(labs, as_of, months)
    return _turnaround(rows, F.percentile_approx("hours", 0.5, accuracy),
                       F.percentile_approx("hours", 0.95, accuracy), min_n, k)


TRIAL_STATES = ("NY", "NJ", "CT")


def trial_band(age_group) -> F.Column:
    """'65+' for '90+' or ages 65 and over, '45-64' for 45 to 64, else NULL."""
    age = age_group.try_cast("int")
    return (F.when(age_group == F.lit("90+"), F.lit("65+"))
            .when(age >= 65, F.lit("65+"))
            .when(age >= 45, F.lit("45-64")))


def trial_cohort(cohort: DataFrame, min_encounters: int = 5, states=TRIAL_STATES, k: int = 500) -> DataFrame:
    """Recruitment list from the research cohort: 45+, given states, enough visits."""
    banded = cohort.withColumn("_band", trial_band(F.col("age_group")))
    return banded.filter(F.col("_band").isNotNull() & (F.col("total_encounters") >= min_encounters)
                         & F.col("state").isin(*states)).select(
        "patient_hash_id", F.col("_band").alias("age_group"), "gender", "state", "total_encounters",
        "total_lab_tests", "first_encounter_day", "last_encounter_day",
    ).orderBy(F.col("total_lab_tests").desc(), F.col("patient_hash_id").asc()).limit(k)


def readmission_rates(encounters: DataFrame, patients: DataFrame, as_of: str, days: int = 30,
                      months: int = 6) -> DataFrame:
    """Share of recent acute index stays followed by a return within ``days`` days.

    Per index encounter type and diagnosis: index stays, stays with at least
    one return, and the rate.  Uses the buckets of :func:`readmissions` in a
    semi join, which only looks for a return and builds no pairs.
    """
    index = (encounters.filter((F.col("status") == F.lit("DISCHARGED"))
                               & F.col("encounter_type").isin("INPATIENT", "EMERGENCY")
                               & (F.col("discharge_date") >= dates.midnight_minus(as_of, months=months)))
             .join(patients.select("patient_id"), "patient_id", "left_semi")
             .select(F.col("encounter_id").alias("initial_encounter_id"), "encounter_type", "diagnosis_code"))
    stays, ret = _stays_and_returns(encounters, as_of, days, months)
    returned = stays.alias("i").join(ret.alias("r"), F.expr(
        "i.patient_id = r.patient_id and i._b = r._b and r.readmit_date > i.initial_discharge "
        f"and r._r - i._d <= {days}"), "left_semi").select("initial_encounter_id").distinct().withColumn("_r", F.lit(1))
    flagged = index.join(returned, "initial_encounter_id", "left")
    out = flagged.groupBy(F.col("encounter_type").alias("index_type"), F.col("diagnosis_code").alias("index_diagnosis")).agg(
        F.count(F.lit(1)).cast("bigint").alias("index_stays"),
        F.count("_r").cast("bigint").alias("readmitted_stays"))
    return out.select("index_type", "index_diagnosis", "index_stays", "readmitted_stays",
                      (F.col("readmitted_stays") * 100.0 / F.col("index_stays")).cast("double").alias("readmission_rate_pct"))


ABNORMAL_LAB_FLAGS = ("HIGH", "LOW", "CRITICAL")


def abnormal_lab_rates(labs: DataFrame, as_of: str, months: int = 3) -> DataFrame:
    """Per test code over the last ``months`` months: results, abnormal and critical shares.

    Identical copies count once; a result is abnormal when flagged HIGH, LOW
    or CRITICAL.
    """
    recent = (labs.filter(F.col("test_date") >= dates.midnight_minus(as_of, months=months))
              .select("lab_result_id", "test_code", "abnormal_flag").dropDuplicates(["lab_result_id"]))
    out = recent.groupBy("test_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("results"),
        F.count_if(F.col("abnormal_flag").isin(*ABNORMAL_LAB_FLAGS)).cast("bigint").alias("abnormal_results"),
        F.count_if(F.col("abnormal_flag") == F.lit("CRITICAL")).cast("bigint").alias("critical_results"))
    return out.select("test_code", "results", "abnormal_results", "critical_results",
                      (F.col("abnormal_results") * 100.0 / F.col("results")).cast("double").alias("abnormal_pct"),
                      (F.col("critical_results") * 100.0 / F.col("results")).cast("double").alias("critical_pct"))
