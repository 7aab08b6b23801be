"""Staging of change logs: one cleaned row per distinct INSERT or UPDATE change.

Staging is stateless per row, so the same functions run on a batch or on each
micro-batch of a stream.  Versions of one key stay separate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions import dates
from wardflow.functions.text import norm_lower, norm_upper
from wardflow.operators.changes import distinct_changes, filter_upserts

CDC_TAIL = ("_cdc_timestamp", "_cdc_operation", "_cdc_sequence")
ABNORMAL_FLAGS = ("H", "L", "A")


def _processed(as_of: str | Column) -> Column:
    return (dates.ts(as_of) if isinstance(as_of, str) else as_of).alias("processed_timestamp")


def upserts(changes: DataFrame, dedupe: bool = True) -> DataFrame:
    rows = filter_upserts(changes)
    return distinct_changes(rows) if dedupe else rows


def masked_ssn(ssn: Column) -> Column:
    """``***-**-`` plus the last four characters; NULL stays NULL."""
    return F.concat(F.lit("***-**-"), F.right(ssn, F.lit(4)))


def shape_patients(rows: DataFrame, as_of: str | Column) -> DataFrame:
    return rows.select(
        "patient_id",
        norm_upper(F.col("first_name")).alias("first_name"),
        norm_upper(F.col("last_name")).alias("last_name"),
        "date_of_birth",
        F.upper("gender").alias("gender"),
        masked_ssn(F.col("ssn")).alias("ssn_masked"),
        "phone",
        norm_lower(F.col("email")).alias("email"),
        "address", "city",
        F.upper("state").alias("state"),
        "zip_code", "insurance_id",
        _processed(as_of), *CDC_TAIL)


def stage_patients(raw: DataFrame, as_of: str, dedupe: bool = True) -> DataFrame:
    """Normalised names, gender, state and email; the SSN replaced by its masked form."""
    return shape_patients(upserts(raw, dedupe), as_of)


def length_of_stay(admission: Column, discharge: Column) -> Column:
    """Calendar days from admission to discharge; NULL when either is NULL."""
    return dates.day_diff(admission, discharge).cast("int")


def shape_encounters(rows: DataFrame, as_of: str | Column) -> DataFrame:
    return rows.select(
        "encounter_id", "patient_id", "encounter_type", "encounter_date", "facility_id", "provider_id",
        "primary_diagnosis_code", "secondary_diagnosis_codes", "encounter_status", "admission_date",
        "discharge_date", "total_charges",
        length_of_stay(F.col("admission_date"), F.col("discharge_date")).alias("length_of_stay_days"),
        _processed(as_of), *CDC_TAIL)


def stage_encounters(raw: DataFrame, as_of: str, dedupe: bool = True) -> DataFrame:
    """Encounter changes with the length of stay in days."""
    return shape_encounters(upserts(raw, dedupe), as_of)


def treatment_days(start: Column, end: Column) -> Column:
    return F.datediff(end, start).cast("int")


def shape_prescriptions(rows: DataFrame, as_of: str | Column) -> DataFrame:
    return rows.select(
        "prescription_id", "patient_id", "encounter_id",
        norm_upper(F.col("medication_name")).alias("medication_name"),
        "medication_code", "dosage", "frequency", "start_date", "end_date",
        treatment_days(F.col("start_date"), F.col("end_date")).alias("treatment_duration_days"),
        "prescribing_provider_id", "pharmacy_id", "refills_remaining", "status",
        _processed(as_of), *CDC_TAIL)


def stage_prescriptions(raw: DataFrame, as_of: str, dedupe: bool = True) -> DataFrame:
    """Normalised medication name and treatment duration in days."""
    return shape_prescriptions(upserts(raw, dedupe), as_of)


def is_abnormal(flag: Column, abnormal=ABNORMAL_FLAGS) -> Column:
    """True exactly when the flag is one of ``abnormal``; NULL gives false."""
    return F.coalesce(flag.isin(*abnormal), F.lit(False))


def shape_lab_results(rows: DataFrame, as_of: str | Column) -> DataFrame:
    return rows.select(
        "lab_result_id", "patient_id", "encounter_id",
        norm_upper(F.col("test_name")).alias("test_name"),
        "test_code", "result_value", "result_unit", "reference_range", "abnormal_flag", "result_date",
        "ordering_provider_id", "lab_facility_id",
        is_abnormal(F.col("abnormal_flag")).alias("is_abnormal"),
        _processed(as_of), *CDC_TAIL)


def stage_lab_results(raw: DataFrame, as_of: str, dedupe: bool = True) -> DataFrame:
    """Normalised test name and abnormal mark."""
    return shape_lab_results(upserts(raw, dedupe), as_of)


def bp_status(systolic: Column, diastolic: Column) -> Column:
    """HYPERTENSIVE, HYPOTENSIVE or NORMAL; NULL comparisons are not true."""
    return (F.when((systolic >= 140) | (diastolic >= 90), F.lit("HYPERTENSIVE"))
            .when((systolic < 90) | (diastolic < 60), F.lit("HYPOTENSIVE"))
            .otherwise(F.lit("NORMAL")))


def temp_status(temperature: Column) -> Column:
    """FEVER above 38.0, HYPOTHERMIA below 36.0, else NORMAL (values as stored)."""
    return (F.when(temperature > F.lit(38.0), F.lit("FEVER"))
            .when(temperature < F.lit(36.0), F.lit("HYPOTHERMIA"))
            .otherwise(F.lit("NORMAL")))


VITAL_COLUMNS = (
    "vital_sign_id", "patient_id", "encounter_id", "measurement_date", "blood_pressure_systolic",
    "blood_pressure_diastolic", "heart_rate", "temperature", "respiratory_rate", "oxygen_saturation",
    "weight_kg", "height_cm", "bmi",
)


def shape_vital_signs(rows: DataFrame, as_of: str | Column) -> DataFrame:
    return rows.select(
        *VITAL_COLUMNS,
        bp_status(F.col("blood_pressure_systolic"), F.col("blood_pressure_diastolic")).alias("bp_status"),
        temp_status(F.col("temperature")).alias("temp_status"),
        _processed(as_of), *CDC_TAIL)


def stage_vital_signs(raw: DataFrame, as_of: str, dedupe: bool = True) -> DataFrame:
    """Blood pressure and temperature classes."""
    return shape_vital_signs(upserts(raw, dedupe), as_of)


#: Staging function and staging table name per change log.
STAGERS = {
    "raw_patients": ("stg_patients", shape_patients),
    "raw_encounters": ("stg_encounters", shape_encounters),
    "raw_prescriptions": ("stg_prescriptions", shape_prescriptions),
    "raw_lab_results": ("stg_lab_results", shape_lab_results),
    "raw_vital_signs": ("stg_vital_signs", shape_vital_signs),
}
