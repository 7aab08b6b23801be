"""Scan, export, replace, clustered-write, preview and landing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import schemas
from wardflow.config import new_work_dir, resolve_as_of, tables_root
from wardflow.operators import facts
from wardflow.sources import sinks
from wardflow.sources.tables import load


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "raw_encounters")


def export_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    return sinks.export_csv(load(spark, data_dir, "query_log"), path or new_work_dir(spark, "query_log_csv"),
                            schemas.QUERY_LOG)


def export_parquet(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    return sinks.export_parquet(load(spark, data_dir, "curated_encounters"),
                                path or new_work_dir(spark, "encounters_parquet"))


def replace_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    live = load(spark, data_dir, "curated_patients").filter(F.col("deleted_at").isNull())
    return sinks.replace_table(live, target or f"{tables_root(spark, data_dir)}/live_patients")


def write_clustered(spark: SparkSession, data_dir: str, as_of: str | None = None, path: str | None = None) -> DataFrame:
    fact = facts.encounters_fact(load(spark, data_dir, "raw_encounters"), resolve_as_of(spark, as_of))
    return sinks.write_clustered(fact, path or new_work_dir(spark, "encounters_fact"), ["patient_id", "encounter_date"])


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return sinks.preview(load(spark, data_dir, "curated_patients"), "patient_id", n)


def land_changes(spark: SparkSession, data_dir: str, op: str = "INSERT", at: str | None = None,
                 log_path: str | None = None) -> DataFrame:
    at = at or resolve_as_of(spark, None)
    return sinks.land_changes(load(spark, data_dir, "curated_patients"), log_path or new_work_dir(spark, "patient_log"),
                              op, at)
