"""Streaming jobs over a data folder, each run to the end of the available input.

Each call works in a fresh folder below the shared root unless ``root`` is
given; calling again with the same ``root`` resumes from the checkpoints and
consumes only what was added since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow import schemas
from wardflow.config import new_work_dir, resolve_as_of, tables_root
from wardflow.sources.tables import load, table_path
from wardflow.streaming import jobs


def _logs(data_dir: str, names=schemas.CHANGE_LOGS) -> dict[str, str]:
    return {n: table_path(data_dir, n) for n in names}


def cdc_stream_to_staging(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return jobs.cdc_stream_to_staging(spark, _logs(data_dir), root or new_work_dir(spark, "staging"))


def stream_current_state(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return jobs.stream_current_state(spark, "raw_lab_results", table_path(data_dir, "raw_lab_results"),
                                     root or new_work_dir(spark, "lab_state"))


def backfill_then_follow(spark: SparkSession, data_dir: str, as_of: str | None = None,
                         root: str | None = None) -> DataFrame:
    return jobs.backfill_then_follow(spark, _logs(data_dir), root or new_work_dir(spark, "follow"),
                                     resolve_as_of(spark, as_of))


def patient_summary_refresh(spark: SparkSession, data_dir: str, as_of: str | None = None,
                            root: str | None = None) -> DataFrame:
    return jobs.patient_summary_refresh(spark, _logs(data_dir, jobs.SUMMARY_LOGS),
                                        root or new_work_dir(spark, "summary"), resolve_as_of(spark, as_of))


def stream_ed_census(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return jobs.stream_ed_census(spark, table_path(data_dir, "curated_encounters"), root or new_work_dir(spark, "census"))


def stream_critical_alerts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return jobs.stream_critical_alerts(spark, table_path(data_dir, "curated_lab_results"),
                                       load(spark, data_dir, "curated_patients"), root or new_work_dir(spark, "alerts"))


def stream_phi_scan(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return jobs.stream_phi_scan(spark, table_path(data_dir, "curated_encounters"), root or new_work_dir(spark, "phi_scan"))


def dashboard_cache(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One refresh of the cache; :func:`wardflow.streaming.jobs.start_dashboard_cache` keeps it fresh."""
    return jobs.refresh_dashboard_cache(load(spark, data_dir, "curated_patients"),
                                        load(spark, data_dir, "curated_encounters"),
                                        target or f"{tables_root(spark, data_dir)}/dashboard_cache")
