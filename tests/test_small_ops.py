"""Small operators checked on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from wardflow import schemas
from wardflow.operators import changes
from wardflow.sources.jdbc import key_range_predicates
from wardflow.sources.tables import read_evolving

TS = dt.datetime
AS_OF = "2024-06-30 23:30:00"


def test_key_range_predicates_cover_every_key_once(spark):
    preds = key_range_predicates("patient_id", ["PT1000", "PT5000"])
    assert preds == ["patient_id < 'PT1000'", "patient_id >= 'PT1000' AND patient_id < 'PT5000'",
                     "patient_id >= 'PT5000'", "patient_id IS NULL"]
    df = spark.createDataFrame([("PT0001",), ("PT1000",), ("PT4999",), ("PT9",), (None,), ("O'Brien",)], "patient_id string")
    counts = [df.filter(p).count() for p in key_range_predicates("patient_id", ["PT1000", "PT5000"])]
    assert sum(counts) == df.count()
    assert key_range_predicates("k", ["it's"])[0] == "k < 'it''s'"


def test_evolving_log_reads_new_column_with_nulls_for_old_rows(spark, scratch):
    old = spark.createDataFrame([], schemas.RAW_PATIENTS)
    t = TS(2024, 1, 1)
    row = ("P1",) + (None,) * 12 + (t, t, t, "INSERT", 1)
    spark.createDataFrame([row], schemas.RAW_PATIENTS).write.parquet(f"{scratch}/log/part=a")
    spark.createDataFrame([row[:-1] + (2,)], schemas.RAW_PATIENTS).withColumn("preferred_language", F.lit("es")) \
        .write.parquet(f"{scratch}/log/part=b")
    df = read_evolving(spark, f"{scratch}/log", schemas.RAW_PATIENTS)
    got = {r._cdc_sequence: r.preferred_language for r in df.collect()}
    assert got == {1: None, 2: "es"} and old.columns == df.columns[: len(old.columns)]
    union = changes.evolve_schema(spark.createDataFrame([row], schemas.RAW_PATIENTS),
                                  df.filter("_cdc_sequence = 2").drop("part"))
    assert union.filter(F.col("preferred_language").isNull()).count() == 1


def test_refresh_status_labels_by_age_of_last_refresh(spark):
    rows = [("STAGING", "stg_a", "5 minutes", "WH", "INCREMENTAL", TS(2024, 6, 30, 23, 0), TS(2024, 6, 30, 23, 0), TS(2024, 6, 30, 23, 5)),
            ("STAGING", "stg_a", "5 minutes", "WH", "INCREMENTAL", TS(2024, 6, 30, 22, 0), TS(2024, 6, 30, 22, 0), TS(2024, 6, 30, 22, 5)),
            ("STAGING", "stg_b", "15 minutes", "WH", "FULL", TS(2024, 6, 30, 22, 59), TS(2024, 6, 30, 22, 59), TS(2024, 6, 30, 23, 14))]
    log = spark.createDataFrame(rows, "schema_name string, name string, target_lag string, warehouse_name string, "
                                      "refresh_mode string, data_timestamp timestamp_ntz, last_refresh_time timestamp_ntz, "
                                      "next_refresh_time timestamp_ntz")
    got = {r.name: (r.minutes_since_refresh, r.status) for r in changes.refresh_status(log, AS_OF).collect()}
    assert got == {"stg_a": (30, "FRESH"), "stg_b": (31, "STALE")}
