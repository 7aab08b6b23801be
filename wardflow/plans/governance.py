"""Masking, policy, audit and identifier-scan jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import schemas
from wardflow.config import resolve_as_of
from wardflow.operators import catalog, changes, facts
from wardflow.operators import governance as gov
from wardflow.operators.deid import redact_with_names
from wardflow.plans import research
from wardflow.sources.tables import load, table_path

#: Role used by the reports that show what a non-privileged reader sees.
ANALYST_ROLE = "ANALYST"
#: Example state assignment used when a job is given none.
DEFAULT_ASSIGNMENTS = {"CARE_COORDINATOR_NE": ("NY", "NJ", "CT")}
SCANNED_COLUMNS = ("chief_complaint", "diagnosis_description")


def apply_masks(spark: SparkSession, data_dir: str, role: str = ANALYST_ROLE) -> DataFrame:
    return gov.apply_masks(load(spark, data_dir, "raw_patients"), gov.RAW_PATIENT_MASKS, role)


def mask_names(spark: SparkSession, data_dir: str, role: str = ANALYST_ROLE) -> DataFrame:
    return gov.mask_names(load(spark, data_dir, "curated_patients"), role)


def apply_row_policy(spark: SparkSession, data_dir: str, user: str = "CARE_COORDINATOR_NE",
                     role: str = ANALYST_ROLE, assignments=None) -> DataFrame:
    assignments = DEFAULT_ASSIGNMENTS if assignments is None else assignments
    return gov.apply_row_policy(load(spark, data_dir, "curated_patients"), assignments, user, role)


def masked_patients_fact(spark: SparkSession, data_dir: str, as_of: str | None = None,
                         role: str = ANALYST_ROLE) -> DataFrame:
    fact = facts.patients_fact(load(spark, data_dir, "raw_patients"), resolve_as_of(spark, as_of))
    return gov.apply_masks(fact, gov.FACT_PATIENT_MASKS, role)


def scan_phi(spark: SparkSession, data_dir: str) -> DataFrame:
    return gov.scan_phi(load(spark, data_dir, "curated_encounters"), SCANNED_COLUMNS)


def phi_scan_after_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    red = redact_with_names(load(spark, data_dir, "curated_encounters"), load(spark, data_dir, "curated_patients"))
    return gov.scan_phi(red, ["chief_complaint_redacted"])


def data_access_audit(spark: SparkSession, data_dir: str, as_of: str | None = None,
                      db: str = "CLINICAL_DATA_PIPELINE") -> DataFrame:
    return gov.data_access_audit(load(spark, data_dir, "query_history"), resolve_as_of(spark, as_of), db)


#: Tables of the data folder that the leak scan reads.
STORED_TABLES = tuple(name for name in schemas.TABLES if name != "events")


def phi_leak_scan(spark: SparkSession, data_dir: str, names: Sequence[str] = STORED_TABLES) -> DataFrame:
    """Identifiers where they don't belong, in every text column that the stored files have, declared or not."""
    stored = spark.read.option("mergeSchema", "true")
    return gov.phi_leak_scan({name: stored.parquet(table_path(data_dir, name)) for name in names})


def unmasked_access_report(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return gov.unmasked_access_report(load(spark, data_dir, "query_history"), load(spark, data_dir, "policy_log"),
                                      resolve_as_of(spark, as_of))


def policy_events(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return gov.policy_events(load(spark, data_dir, "policy_log"), resolve_as_of(spark, as_of))


def refresh_status(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return changes.refresh_status(load(spark, data_dir, "refresh_log"), resolve_as_of(spark, as_of))


def target_lag_report(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return changes.target_lag_report(load(spark, data_dir, "refresh_log"), resolve_as_of(spark, as_of))


def tag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.tag_report(load(spark, data_dir, "catalog_entries"))


def compliance_report(spark: SparkSession, data_dir: str, as_of: str | None = None,
                      policies: DataFrame | None = None, outputs: dict[str, DataFrame] | None = None) -> DataFrame:
    """Checks of the masking policies and of what analysts and researchers can read.

    ``policies`` is the table of defined policies, by default those of the
    catalogue; ``outputs`` are the published tables, by default the masked change
    log and fact, the redacted notes and the research patients.
    """
    if policies is None:
        policies = load(spark, data_dir, "catalog_entries").filter(F.col("entry_kind") == "MASKING_POLICY").select(
            F.col("object_name").alias("policy_name"), "deleted")
    if outputs is None:
        outputs = {"the masked change log": apply_masks(spark, data_dir),
                   "the masked patient fact": masked_patients_fact(spark, data_dir, as_of),
                   "the redacted notes": research.redact_notes(spark, data_dir),
                   "the research patients": research.deidentify_patients(spark, data_dir, as_of)}
    return gov.compliance_report(policies, outputs, resolve_as_of(spark, as_of))
