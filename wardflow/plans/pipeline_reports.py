"""Change-log, staging and fact jobs over the raw change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow import schemas
from wardflow.config import resolve_as_of, tables_root
from wardflow.operators import changes, facts, staging
from wardflow.sources.sinks import replace_table
from wardflow.sources.tables import load, load_logs


def filter_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.filter_upserts(load(spark, data_dir, "raw_lab_results"))


def current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.current_state(load(spark, data_dir, "raw_lab_results"), "lab_result_id")


def patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each patient's record and when it was valid."""
    columns = [c for c in schemas.entity_columns("raw_patients") if c not in ("patient_id", "created_at", "updated_at")]
    return changes.record_history(load(spark, data_dir, "raw_patients"), "patient_id", columns)


def pending_changes(spark: SparkSession, data_dir: str, consumed: dict | None = None) -> DataFrame:
    return changes.pending_changes(load_logs(spark, data_dir), consumed)


def stream_status(spark: SparkSession, data_dir: str, offsets: dict | None = None, as_of: str | None = None,
                  retention_days: int = 14) -> DataFrame:
    return changes.stream_status(load_logs(spark, data_dir), offsets, resolve_as_of(spark, as_of), retention_days)


def validate_change_logs(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Rule checks per log; rows with an unusable operation replace the quarantine table."""
    report, quarantine = changes.validate_change_logs(load_logs(spark, data_dir), schemas.LOG_KEYS)
    replace_table(quarantine, quarantine_path or f"{tables_root(spark, data_dir)}/change_log_quarantine")
    return report


def stage_patients(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return staging.stage_patients(load(spark, data_dir, "raw_patients"), resolve_as_of(spark, as_of))


def stage_encounters(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return staging.stage_encounters(load(spark, data_dir, "raw_encounters"), resolve_as_of(spark, as_of))


def stage_prescriptions(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return staging.stage_prescriptions(load(spark, data_dir, "raw_prescriptions"), resolve_as_of(spark, as_of))


def stage_lab_results(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return staging.stage_lab_results(load(spark, data_dir, "raw_lab_results"), resolve_as_of(spark, as_of))


def stage_vital_signs(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return staging.stage_vital_signs(load(spark, data_dir, "raw_vital_signs"), resolve_as_of(spark, as_of))


def patients_fact(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return facts.patients_fact(load(spark, data_dir, "raw_patients"), resolve_as_of(spark, as_of))


def encounters_fact(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return facts.encounters_fact(load(spark, data_dir, "raw_encounters"), resolve_as_of(spark, as_of))


def prescriptions_fact(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return facts.prescriptions_fact(load(spark, data_dir, "raw_prescriptions"), resolve_as_of(spark, as_of))


def lab_results_fact(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return facts.lab_results_fact(load(spark, data_dir, "raw_lab_results"), resolve_as_of(spark, as_of))


def vital_signs_fact(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return facts.vital_signs_fact(load(spark, data_dir, "raw_vital_signs"), resolve_as_of(spark, as_of))


def patient_summary(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    logs = load_logs(spark, data_dir, schemas.CHANGE_LOGS[:4])
    return facts.patient_summary(*logs.values(), resolve_as_of(spark, as_of))


def patient_360(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return facts.patient_360(*load_logs(spark, data_dir).values(), resolve_as_of(spark, as_of))


def high_risk_patients(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return facts.high_risk_patients(patient_360(spark, data_dir, as_of))


def monthly_encounter_metrics(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return facts.monthly_encounter_metrics(encounters_fact(spark, data_dir, as_of))


def top_medications(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return facts.top_medications(prescriptions_fact(spark, data_dir, as_of))


ROW_COUNT_TABLES = (
    "raw_patients", "raw_encounters", "raw_prescriptions", "raw_lab_results", "raw_vital_signs",
    "curated_patients", "curated_encounters", "curated_lab_results", "metering", "query_history",
    "query_log", "monthly_budget",
)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.table_row_counts({n: load(spark, data_dir, n) for n in ROW_COUNT_TABLES})


def monthly_vital_status(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return facts.monthly_vital_status(vital_signs_fact(spark, data_dir, as_of))
