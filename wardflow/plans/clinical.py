"""Clinical report jobs over the curated layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.config import resolve_as_of
from wardflow.operators import clinical as ops
from wardflow.sources.tables import load


def _curated(spark, data_dir, *names):
    return [load(spark, data_dir, f"curated_{n}") for n in names]


def patient_dashboard(spark: SparkSession, data_dir: str, as_of: str | None = None,
                      ids: DataFrame | None = None) -> DataFrame:
    p, e, labs = _curated(spark, data_dir, "patients", "encounters", "lab_results")
    return ops.patient_dashboard(p, e, labs, resolve_as_of(spark, as_of), ids)


def recent_encounters(spark: SparkSession, data_dir: str, k: int = 10, ids: DataFrame | None = None) -> DataFrame:
    p, e = _curated(spark, data_dir, "patients", "encounters")
    return ops.recent_encounters(p, e, k, ids)


def recent_labs(spark: SparkSession, data_dir: str, k: int = 20, ids: DataFrame | None = None) -> DataFrame:
    p, labs = _curated(spark, data_dir, "patients", "lab_results")
    return ops.recent_labs(p, labs, k, ids)


def diabetes_cohort(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    p, e, labs = _curated(spark, data_dir, "patients", "encounters", "lab_results")
    return ops.diabetes_cohort(p, e, labs, resolve_as_of(spark, as_of))


def critical_lab_alerts(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    labs, p = _curated(spark, data_dir, "lab_results", "patients")
    return ops.critical_lab_alerts(labs, p, resolve_as_of(spark, as_of))


def ed_census(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    (e,) = _curated(spark, data_dir, "encounters")
    return ops.ed_census(e, resolve_as_of(spark, as_of))


def daily_bed_census(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    (e,) = _curated(spark, data_dir, "encounters")
    return ops.daily_bed_census(e, resolve_as_of(spark, as_of))


def provider_performance(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    (e,) = _curated(spark, data_dir, "encounters")
    return ops.provider_performance(e, resolve_as_of(spark, as_of))


def disease_prevalence(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    p, e = _curated(spark, data_dir, "patients", "encounters")
    return ops.disease_prevalence(p, e, resolve_as_of(spark, as_of))


def readmissions(spark: SparkSession, data_dir: str, as_of: str | None = None, days: int = 30) -> DataFrame:
    e, p = _curated(spark, data_dir, "encounters", "patients")
    return ops.readmissions(e, p, resolve_as_of(spark, as_of), days)


def lab_turnaround(spark: SparkSession, data_dir: str, as_of: str | None = None, min_n: int = 100) -> DataFrame:
    (labs,) = _curated(spark, data_dir, "lab_results")
    return ops.lab_turnaround(labs, resolve_as_of(spark, as_of), min_n)


def lab_turnaround_approx(spark: SparkSession, data_dir: str, as_of: str | None = None,
                          min_n: int = 100) -> DataFrame:
    (labs,) = _curated(spark, data_dir, "lab_results")
    return ops.lab_turnaround_approx(labs, resolve_as_of(spark, as_of), min_n)


def readmission_rates(spark: SparkSession, data_dir: str, as_of: str | None = None, days: int = 30) -> DataFrame:
    e, p = _curated(spark, data_dir, "encounters", "patients")
    return ops.readmission_rates(e, p, resolve_as_of(spark, as_of), days)


def abnormal_lab_rates(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    (labs,) = _curated(spark, data_dir, "lab_results")
    return ops.abnormal_lab_rates(labs, resolve_as_of(spark, as_of))
