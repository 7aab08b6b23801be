"""Retained snapshot jobs for the patient table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.config import DEFAULT_USER, new_work_dir, resolve_as_of
from wardflow.operators import snapshots as ops
from wardflow.sources.tables import load


def snapshot_table(spark: SparkSession, data_dir: str, as_of: str | None = None, user: str = DEFAULT_USER,
                   root: str | None = None) -> DataFrame:
    return ops.snapshot_table(load(spark, data_dir, "curated_patients"), root or new_work_dir(spark, "snapshots"),
                              resolve_as_of(spark, as_of), user)


def snapshot_and_verify(spark: SparkSession, data_dir: str, as_of: str | None = None, user: str = DEFAULT_USER,
                        root: str | None = None) -> DataFrame:
    return ops.snapshot_and_verify(load(spark, data_dir, "curated_patients"), root or new_work_dir(spark, "snapshots"),
                                   resolve_as_of(spark, as_of), user, "patient_id")
