"""Tags, access and identifier reports on small tables made up for the tests."""


import phi_reference
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from wardflow.operators import catalog, changes, clinical
from wardflow.plans import governance as jobs
from wardflow.plans import pipeline_reports
from wardflow.sources.tables import load

AS_OF = "2024-06-30 23:30:00"


def _entries(spark, columns, tags):
    rows = [("COLUMN", *c, 1, None, None) for c in columns] + [("TAG", *scope, None, name, value) for scope, name, value in tags]
    return spark.createDataFrame(rows, "entry_kind string, object_database string, object_schema string, object_name string, "
                                 "column_name string, ordinal_position int, tag_name string, tag_value string").withColumn(
                                     "deleted", F.lit(None).cast("timestamp_ntz"))


def test_narrowest_tag_wins_at_every_level(spark):
    columns = [("D", "S", "T", "C"), ("D", "S", "T", "C2"), ("D", "S", "T2", "C"), ("D", "S2", "T", "C"), ("E", "S", "T", "C")]
    level = "DATA_CLASSIFICATION"
    tags = [(("D", None, None, None), level, "PUBLIC"), (("D", "S", None, None), level, "INTERNAL"), (("D", "S", "T", None), level, "secret"),
            (("D", "S", "T", "C"), level, "PHI"), (("D", "S", "GONE", "C"), level, "PHI"), (("D", None, None, None), "OWNER", "anyone")]
    got = {(*r[:4], r.tag_name): (r.tag_value, r.set_on, r.allowed) for r in catalog.tag_report(_entries(spark, columns, tags)).collect()}
    assert {k[:4]: v for k, v in got.items() if k[4] == level} == {
        columns[0]: ("PHI", "COLUMN", True), columns[1]: ("secret", "TABLE", False),
        columns[2]: ("INTERNAL", "SCHEMA", True), columns[3]: ("PUBLIC", "DATABASE", True)}
    assert {k[:4]: v for k, v in got.items() if k[4] == "OWNER"} == dict.fromkeys(columns[:4], ("anyone", "DATABASE", True))


def test_history_reopens_after_a_delete_and_merges_equal_updates(spark):
    rows = [(1, "INSERT", "a", 1), (1, "UPDATE", "a", 2), (1, "UPDATE", "b", 3), (1, "UPDATE", "b", 3), (2, "DELETE", None, 4), (2, "DELETE", None, 5),
            (2, "INSERT", "b", 6), (2, "UPDATE", None, 7), (3, "UPDATE", None, 8), (3, None, "x", 9), (4, "update", "y", 10)]
    log = spark.createDataFrame([("k", *r) for r in reversed(rows)], "k string, t int, _cdc_operation string, v string, _cdc_sequence long") \
        .withColumn("_cdc_timestamp", F.col("t"))
    got = [tuple(r) for r in changes.record_history(log.repartition(3), "k", ["v"]).orderBy("version").collect()]
    assert got == [("k", 1, "a", 1, 1, False), ("k", 2, "b", 1, 2, False), ("k", 3, "b", 2, 2, False), ("k", 4, None, 2, None, True)]


def test_patients_with_a_current_version_are_those_of_the_fact_table(spark, sf001):
    history = pipeline_reports.patient_history(spark, sf001)
    current = [r.patient_id for r in history.filter("is_current").select("patient_id").collect()]
    assert len(current) == len(set(current))
    assert set(current) == {r.patient_id for r in pipeline_reports.patients_fact(spark, sf001).select("patient_id").collect()}


def test_occupied_beds_follow_from_the_day_before(spark, sf001):
    extra = [("x", "INPATIENT", "2024-06-01 10:00", "2024-06-01 09:00"), ("x", "INPATIENT", "2024-07-01 10:00", None),
             ("y", "INPATIENT", "2024-06-29 10:00", "2024-06-29 11:00"), (None, "INPATIENT", "2024-06-30 10:00", "2024-07-02 10:00")]
    stays = load(spark, sf001, "curated_encounters").select("facility_id", "encounter_type", "encounter_date", "discharge_date", "deleted_at").union(
        spark.createDataFrame(extra, "f string, t string, a string, b string").select(
            "f", "t", F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz"), F.lit(None).cast("timestamp_ntz")))
    by_facility = {}
    for r in clinical.daily_bed_census(stays, AS_OF).orderBy("census_date").collect():
        by_facility.setdefault(r.facility_id, []).append(r)
    assert "x" not in by_facility and [tuple(r)[2:] for r in by_facility["y"]] == [(1, 1, 0), (0, 0, 0)]
    for days in by_facility.values():
        assert [(b.census_date - a.census_date).days for a, b in zip(days, days[1:])] == [1] * (len(days) - 1)
        before = [0] + [d.occupied for d in days]
        assert all(d.occupied == b + d.admissions - d.discharges >= 0 for b, d in zip(before, days))


def test_leak_scan_equals_a_plain_search_of_every_text_column(spark, tiny):
    want = {}
    for name in jobs.STORED_TABLES:
        table = pq.read_table(f"{tiny}/{name}.parquet")
        for column in table.schema.names:
            if str(table.schema.field(column).type) in ("string", "large_string"):
                for kind in phi_reference.RULES:
                    hits = [n for text in table[column].to_pylist() if (n := phi_reference.count(text, kind))]
                    if hits and kind != column:
                        want[name, column, kind] = (len(hits), sum(hits))
    got = {tuple(r[:3]): tuple(r[3:]) for r in jobs.phi_leak_scan(spark, tiny).collect()}
    assert got == want and ("clinical_notes", "note_text", "phone") in got


def test_leak_scan_finds_a_new_text_column(spark, scratch):
    # The phone numbers are made up for the test.
    spark.createDataFrame([("a\t212-555-0147\n", "212-555-0148", ["212-555-0149"])], "remark string, phone string, others array<string>").write.parquet(
        f"{scratch}/query_log.parquet")
    assert [tuple(r) for r in jobs.phi_leak_scan(spark, scratch, ["query_log"]).collect()] == [("query_log", "remark", "phone", 1, 1)]


def test_three_masking_policies_are_too_few(spark, sf001, scratch):
    entries = load(spark, sf001, "catalog_entries")
    policies = entries.filter("entry_kind = 'MASKING_POLICY' and deleted is null").limit(3)
    entries.filter("entry_kind = 'MASKING_POLICY' and deleted is not null").union(policies).write.parquet(f"{scratch}/catalog_entries.parquet")
    assert [(r.status, r.found) for r in jobs.compliance_report(spark, scratch, outputs={}).collect()] == [("NON-COMPLIANT", 3)]
    assert jobs.compliance_report(spark, sf001, outputs={}).first().status == "COMPLIANT"
