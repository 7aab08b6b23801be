"""Jobs that maintain tables: alerts appended once, research data clean, caches refreshed."""

import contextlib
import hashlib
import io
import time
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wardflow import config, schemas
from wardflow.plans import cost, governance
from wardflow.sources import sinks
from wardflow.sources.tables import load, table_path
from wardflow.streaming import jobs


def test_cost_job_replaces_baseline_and_appends_one_alert(spark, sf001):
    before = cost.read_alert_log(spark, sf001)
    n0 = before.count() if before is not None else 0
    anomalies = cost.cost_anomaly_job(spark, sf001).collect()
    over = [a for a in anomalies if a.z_score > 2]
    log = cost.read_alert_log(spark, sf001)
    assert log.count() == n0 + (1 if over else 0)
    if over:
        newest = log.orderBy(F.col("alert_timestamp").desc()).first()
        assert newest.anomaly_count == len(over) and newest.acknowledged is False
    base = spark.read.parquet(cost.baseline_path(spark, sf001))
    assert base.count() == base.select("warehouse_name").distinct().count() > 0


@pytest.fixture()
def clinic(spark, scratch):
    """A data folder with one made-up patient of 60, who has five encounters and a lab result."""
    rows = {"curated_patients": [{"patient_id": "P1", "first_name": "Ada", "date_of_birth": date(1964, 1, 2), "state": "NY"}],
            "curated_encounters": [{"encounter_id": f"E{i}", "patient_id": "P1", "chief_complaint": "Ada coughs"} for i in range(5)],
            "curated_lab_results": [{"lab_result_id": "L1", "patient_id": "P1"}], "raw_patients": [], "catalog_entries": []}
    for name, given in rows.items():
        spark.createDataFrame(given, schemas.TABLES[name]).write.parquet(table_path(scratch, name))
    return scratch


@pytest.mark.parametrize("job, rows", [
    (governance.compliance_report, 5),
])
def test_clusters_need_no_secret_for_pseudonyms(spark, clinic, monkeypatch, job, rows):
    monkeypatch.delenv("WARDFLOW_PSEUDONYM_SECRET", raising=False)
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster.example:7077")
    found = job(spark, clinic).collect()
    assert len(found) == rows
    if "patient_hash_id" in found[0]:
        assert {r.patient_hash_id for r in found} == {hashlib.sha256(f"{config.passing_secret()}P1".encode()).hexdigest()}


def test_dashboard_cache_equals_a_recount_after_every_kind_of_change(spark, sf001, scratch):
    encounters, patients = load(spark, sf001, "curated_encounters"), load(spark, sf001, "curated_patients")
    target = f"{scratch}/cache"
    ids = [r.encounter_id for r in encounters.orderBy("encounter_id").limit(2).collect()]
    idle = patients.join(encounters, "patient_id", "left_anti").agg(F.min("patient_id")).first()[0]
    moved = encounters.withColumn("patient_id", F.when(F.col("encounter_id") == ids[0], idle).otherwise(F.col("patient_id")))
    removed = moved.filter(F.col("encounter_id") != ids[1])
    for now in (encounters.limit(50), encounters, moved, removed):
        got = jobs.refresh_dashboard_cache(patients, now, target)
        counts = {r.patient_id: r["count"] for r in now.select("patient_id", "encounter_id").distinct().groupBy("patient_id").count().collect()}
        assert {r.patient_id: r.encounter_count for r in got.collect()} == {r.patient_id: counts.get(r.patient_id, 0) for r in patients.collect()}
    assert sinks.stored_versions(spark, target) == [target]


def test_dashboard_cache_keeps_up_by_itself(spark, sf001, scratch):
    encounters, patients = load(spark, sf001, "curated_encounters"), load(spark, sf001, "curated_patients")
    folder, target = f"{scratch}/encounters", f"{scratch}/cache"
    encounters.limit(10).write.parquet(folder)

    def total():
        return jobs.read_dashboard_cache(patients, target).agg(F.sum("encounter_count")).first()[0]

    refreshes = []

    def read():
        refreshes.append(1)
        return spark.read.schema(schemas.CURATED_ENCOUNTERS).parquet(folder)

    q = jobs.start_dashboard_cache(spark, lambda: patients, read, target, f"{scratch}/clock", "1 second")
    try:
        deadline = time.time() + 90
        while len(refreshes) < 2 and time.time() < deadline:
            time.sleep(0.2)
        encounters.limit(0).union(encounters.orderBy("encounter_id").limit(30)).write.mode("append").parquet(folder)
        seen = len(refreshes)
        while len(refreshes) < seen + 3 and time.time() < deadline:
            time.sleep(0.2)
    finally:
        q.stop()
    assert 10 < total() <= 40


def test_daily_clock_calls_refresh(spark, scratch):
    calls = []
    q = jobs.start_clock(spark, "clock", lambda: calls.append(time.time()), f"{scratch}/clock", interval="1 second")
    try:
        deadline = time.time() + 60
        while len(calls) < 2 and time.time() < deadline:
            time.sleep(0.5)
    finally:
        q.stop()
    assert len(calls) >= 2


def test_staging_paths_accept_single_files(spark, sf001):
    from wardflow.streaming.io import read_stream
    s = read_stream(spark, table_path(sf001, "raw_patients"), schemas.RAW_PATIENTS)
    assert s.isStreaming and s.columns == schemas.RAW_PATIENTS.fieldNames()
