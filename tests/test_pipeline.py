"""Batch pipeline jobs: gated reloads, audit rows with the real outcome, failures raise."""

import pytest
from pyspark.sql import functions as F

from wardflow import schemas
from wardflow.plans import pipeline
from wardflow.sources.tables import load_logs


def _tops(spark, data_dir):
    return {n: df.agg(F.max("_cdc_sequence")).first()[0] for n, df in load_logs(spark, data_dir).items()}


def test_reload_writes_nothing_when_nothing_pending(spark, tiny, scratch):
    out = pipeline.reload_facts_if_pending(spark, tiny, consumed=_tops(spark, tiny), root=f"{scratch}/facts")
    assert out.count() == 0
    from wardflow.config import path_exists
    assert not path_exists(spark, f"{scratch}/facts")


def test_reload_rebuilds_when_pending(spark, tiny, scratch):
    tops = _tops(spark, tiny)
    tops["raw_patients"] -= 1
    out = {r.table_name: (r.pending, r.row_count) for r in
           pipeline.reload_facts_if_pending(spark, tiny, consumed=tops, root=f"{scratch}/facts").collect()}
    assert out["patients_fact"][0] >= 1 and out["encounters_fact"][0] == 0
    assert all(n > 0 for _, n in out.values())


def test_fact_rebuild_is_repeatable_and_audited(spark, tiny, scratch):
    a = sorted(pipeline.cdc_to_fact_tables(spark, tiny, root=f"{scratch}/f").collect())
    b = sorted(pipeline.cdc_to_fact_tables(spark, tiny, root=f"{scratch}/f").collect())
    assert a == b
    log = spark.read.schema(schemas.ACCESS_LOG).parquet(pipeline.access_log_path(spark, tiny))
    assert log.filter(F.col("query_text").startswith("FACT_REBUILD: ")).count() >= 2
    assert log.select("log_id").distinct().count() == log.count()


def test_scheduled_run_audits_failure_then_raises(spark, data_root, scratch):
    missing = f"{scratch}/no-such-folder"
    with pytest.raises(Exception):
        pipeline.scheduled_refresh_run(spark, missing)
    log = spark.read.schema(schemas.ACCESS_LOG).parquet(pipeline.access_log_path(spark, missing))
    row = log.first()
    assert row.execution_status == "FAIL" and row.query_text.startswith("SCHEDULED_RUN: ")


def test_validation_quarantines_bad_operations(spark, sf001, scratch):
    from wardflow.plans import pipeline_reports

    report = {r.table_name: r for r in pipeline_reports.validate_change_logs(spark, sf001, f"{scratch}/q").collect()}
    q = spark.read.parquet(f"{scratch}/q")
    assert q.count() == sum(r.bad_operation for r in report.values()) > 0
    assert {r.table_name for r in q.select("table_name").distinct().collect()} <= set(report)
