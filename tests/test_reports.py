"""Reports without a SQL statement: bounds, shapes and compatibility modes."""

import math

import pyarrow.parquet as pq
import sqlcheck
from pyspark.sql import functions as F

from wardflow.operators import clinical
from wardflow.plans import clinical as clinical_jobs
from wardflow.plans import cost, governance, synthetic
from wardflow.sources.tables import load

AS_OF = "2024-06-30 23:30:00"


def _sorted_hours(spark, sf):
    rows = clinical._turnaround_rows(load(spark, sf, "curated_lab_results"), AS_OF, 3)
    out = {}
    for r in rows.collect():
        out.setdefault(r.test_name, []).append(r.hours)
    return {k: sorted(v) for k, v in out.items()}


def test_approximate_turnaround_within_rank_bounds(spark, sf001):
    exact = {r.test_name: r for r in clinical_jobs.lab_turnaround(spark, sf001).collect()}
    approx = {r.test_name: r for r in clinical_jobs.lab_turnaround_approx(spark, sf001).collect()}
    assert set(exact) == set(approx)
    hours = _sorted_hours(spark, sf001)
    for name, a in approx.items():
        e = exact[name]
        assert (a.test_count, a.avg_turnaround_hours, a.delayed_count, a.delayed_pct) == \
               (e.test_count, e.avg_turnaround_hours, e.delayed_count, e.delayed_pct)
        s, n = hours[name], a.test_count
        for q, v in (((n - 1) / 2, a.median_turnaround_hours), (0.95 * (n - 1), a.p95_turnaround_hours)):
            lo = s[max(0, math.floor(q - 0.01 * n))]
            hi = s[min(n - 1, math.ceil(q + 0.01 * n))]
            assert lo <= v <= hi


def test_approximate_latency_within_rank_bounds(spark, sf001):
    exact = {r.query_name: r for r in cost.latency_report(spark, sf001).collect()}
    approx = {r.query_name: r for r in cost.latency_report_approx(spark, sf001).collect()}
    log = pq.read_table(f"{sf001}/query_log.parquet").to_pylist()
    for name, a in approx.items():
        e = exact[name]
        assert (a.executed, a.failed, a.success_count, a.min_ms, a.max_ms, a.pct_under_sla, a.target_met) == \
               (e.executed, e.failed, e.success_count, e.min_ms, e.max_ms, e.pct_under_sla, e.target_met)
        assert abs(a.mean_ms - e.mean_ms) < 1e-9 * max(1.0, abs(e.mean_ms))
        s = sorted(r["execution_time_ms"] for r in log if r["success"] and (name == "ALL" or r["query_name"] == name))
        n = len(s)
        for rank, v in ((n // 2, a.median_ms), (n * 95 // 100, a.p95_ms), (n * 99 // 100, a.p99_ms)):
            ranks = [i for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(i - rank) for i in ranks) <= 0.01 * n


def test_seed_tables_have_padded_unique_ids(spark, sf001, scratch):
    counts = {r.table_name: r.row_count for r in synthetic.generate_seed_tables(spark, sf001, root=scratch).collect()}
    sizes = [load(spark, sf001, f"curated_{t}").count() for t in ("patients", "encounters", "lab_results")]
    assert [counts["patients"], counts["encounters"], counts["lab_results"]] == sizes
    p = spark.read.parquet(f"{scratch}/patients")
    assert p.filter(~F.col("patient_id").rlike("^P[0-9]{6}$")).count() == 0
    assert p.select("mrn").distinct().count() == p.count()
    labs = spark.read.parquet(f"{scratch}/lab_results")
    enc = spark.read.parquet(f"{scratch}/encounters")
    assert labs.join(enc, ["encounter_id", "patient_id"], "left_anti").count() == 0


def test_compliance_report_finds_raw_identifiers_and_missing_policies(spark, sf001):
    rows = governance.compliance_report(spark, sf001).collect()
    assert len(rows) == 5 and {r.status for r in rows} == {"COMPLIANT"}
    # Both addresses are made up for the test.
    published = spark.createDataFrame([("j***@example.org",), ("jane@example.org",), (None,)], "contact string")
    policies = spark.sql("select 'mask_ssn' as policy_name, cast(null as timestamp_ntz) as deleted")
    rows = governance.compliance_report(spark, sf001, policies=policies, outputs={"contacts": published}).collect()
    assert [(r.status, r.found) for r in rows] == [("NON-COMPLIANT", 1), ("NON-COMPLIANT", 1)]


def test_prevalence_counts_each_live_patient_once(spark, sf001):
    conditions = {"diabetes_count": "E11", "hypertension_count": "I10", "copd_count": "J44"}
    codes = {}
    for e in pq.read_table(f"{sf001}/curated_encounters.parquet").to_pylist():
        codes.setdefault(e["patient_id"], set()).add(e["diagnosis_code"])
    want = {}
    for p in pq.read_table(f"{sf001}/curated_patients.parquet").to_pylist():
        if p["deleted_at"] is None:
            has = [any(c.startswith(prefix) for c in codes.get(p["patient_id"], ())) for prefix in conditions.values()]
            counts = want.setdefault(p["gender"], [0] * 4)
            want[p["gender"]] = [n + x for n, x in zip(counts, [1, *has])]
    got, rows = {}, clinical_jobs.disease_prevalence(spark, sf001).collect()
    for r in rows:
        got[r.gender] = [n + r[c] for n, c in zip(got.get(r.gender, [0] * 4), ("total_patients", *conditions))]
        assert math.isclose(r.diabetes_prevalence_pct, 100 * r.diabetes_count / r.total_patients)
    assert got == want and len({(r.age_group, r.gender) for r in rows}) == len(rows)


def test_synthetic_tables_belong_together(spark, sf001, scratch):
    counts = {r.table_name: r.row_count for r in synthetic.synthetic_clinical_tables(spark, sf001, n=200, root=scratch).collect()}
    tables = {name: spark.read.parquet(f"{scratch}/{name}") for name in counts}
    assert counts == {name: df.count() for name, df in tables.items()} and counts["patients"] == 200
    assert tables["encounters"].join(tables["patients"], "patient_id", "left_anti").count() == 0
    assert tables["lab_results"].join(tables["encounters"], ["encounter_id", "patient_id"], "left_anti").count() == 0
