"""Sinks round-trip, replacements survive failures, snapshots are written once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardflow import config, schemas
from wardflow.operators import snapshots
from wardflow.sources import sinks
from wardflow.sources.tables import SchemaMismatch, load, read_table


def test_csv_round_trip_with_awkward_values(spark, scratch):
    rows = [("a,b", "q\"1", 1.5, 3, dt.datetime(2024, 1, 2, 3, 4, 5), True, "line1\nline2", 7),
            ("", None, None, None, dt.datetime(2024, 1, 2, 3, 4, 5, 123456), False, None, None),
            (None, "x", 0.1 + 0.2, 0, None, None, "", 1)]
    df = spark.createDataFrame(rows, schemas.QUERY_LOG)
    back = sinks.export_csv(df, f"{scratch}/csv", schemas.QUERY_LOG)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_csv_and_parquet_exports_of_tables(spark, sf001, scratch):
    q = load(spark, sf001, "query_log")
    assert sinks.export_csv(q, f"{scratch}/q", schemas.QUERY_LOG).exceptAll(q).count() == 0
    e = load(spark, sf001, "curated_encounters")
    back = sinks.export_parquet(e, f"{scratch}/e")
    assert back.schema == e.schema and back.exceptAll(e).count() == 0 and e.exceptAll(back).count() == 0
    files = [f for f in back.inputFiles()]
    assert files and all(".snappy." in f for f in files)


def test_replace_keeps_old_content_when_write_fails(spark, scratch):
    target = f"{scratch}/t"
    sinks.replace_table(spark.range(5), target)
    bad = spark.range(3).select((F.col("id") / F.lit(0)).cast("int").alias("id")) \
        .select(F.assert_true(F.col("id") > 100).alias("x"))
    with pytest.raises(Exception):
        sinks.replace_table(bad, target)
    assert sorted(r.id for r in spark.read.parquet(target).collect()) == [0, 1, 2, 3, 4]
    sinks.replace_table(spark.range(2), target)
    assert spark.read.parquet(target).count() == 2


def test_clustered_write_orders_by_keys(spark, scratch):
    df = spark.createDataFrame([(f"P{i % 13}", dt.datetime(2024, 1, 1) + dt.timedelta(days=i)) for i in range(200)],
                               "patient_id string, encounter_date timestamp_ntz")
    sinks.write_clustered(df, f"{scratch}/c", ["patient_id", "encounter_date"], files_hint=4)
    per_file = spark.read.parquet(f"{scratch}/c").withColumn("f", F.input_file_name())
    ranges = per_file.groupBy("f").agg(F.min("patient_id").alias("lo"), F.max("patient_id").alias("hi")).orderBy("lo").collect()
    for a, b in zip(ranges, ranges[1:]):
        assert a.hi <= b.lo
    assert per_file.filter("patient_id = 'P3'").select("f").distinct().count() <= 2


def test_append_with_defaults_fills_omitted_columns(spark, scratch):
    path = f"{scratch}/b"
    import decimal
    spark.createDataFrame([(dt.date(2024, 6, 1), "X", decimal.Decimal("5.00"), None)], schemas.MONTHLY_BUDGET).write.parquet(path)
    out = sinks.append_with_defaults(spark, path, [{"budget_month": dt.date(2024, 6, 1), "warehouse_name": "Y",
                                                    "monthly_budget_usd": decimal.Decimal("100.00")}],
                                     schemas.MONTHLY_BUDGET, {"alert_threshold_pct": 75.00})
    got = {r.warehouse_name: r.alert_threshold_pct for r in out.collect()}
    assert got == {"X": None, "Y": decimal.Decimal("75.00")}


def test_land_changes_appends_above_existing_positions(spark, sf001, scratch):
    p = load(spark, sf001, "curated_patients")
    log = f"{scratch}/log"
    first = sinks.land_changes(p, log, "INSERT", "2024-06-30 00:00:00")
    second = sinks.land_changes(p, log, "UPDATE", "2024-06-30 01:00:00")
    top = first.agg(F.max("_cdc_sequence")).first()[0]
    assert second.agg(F.min("_cdc_sequence")).first()[0] > top
    assert spark.read.parquet(log).count() == 2 * p.count()
    assert spark.read.parquet(log).select("_cdc_sequence").distinct().count() == 2 * p.count()


def test_second_snapshot_for_a_date_fails(spark, sf001, scratch):
    p = load(spark, sf001, "curated_patients")
    snap = snapshots.snapshot_table(p, scratch, "2024-06-30 23:30:00", "tester")
    assert snap.select("backup_id").distinct().count() == p.count()
    with pytest.raises(Exception):
        snapshots.snapshot_table(p.limit(1), scratch, "2024-06-30 08:00:00", "tester")
    assert spark.read.parquet(snapshots.snapshot_path(scratch, "2024-06-30 00:00:00")).count() == p.count()


def test_verify_detects_added_missing_and_changed(spark, sf001, scratch):
    p = load(spark, sf001, "curated_patients")
    snap = snapshots.snapshot_table(p, scratch, "2024-06-30 23:30:00", "tester")
    ids = sorted(r.patient_id for r in p.select("patient_id").collect())
    other = (p.filter(F.col("patient_id") != ids[0])
             .withColumn("email", F.when(F.col("patient_id") == ids[1], F.lit("changed@example.test")).otherwise(F.col("email")))
             .withColumn("city", F.when(F.col("patient_id") == ids[1], F.lit(None)).otherwise(F.col("city")))
             .unionByName(p.filter(F.col("patient_id") == ids[2]).withColumn("patient_id", F.lit("ZZ-NEW"))))
    got = {r.patient_id: (r.status, r.changed_columns) for r in snapshots.verify_snapshot(snap, other, "patient_id").collect()}
    expect_city = p.filter(F.col("patient_id") == ids[1]).first().city is not None
    assert got[ids[0]] == ("MISSING", None) and got["ZZ-NEW"] == ("ADDED", None)
    assert got[ids[1]] == ("CHANGED", "city,email" if expect_city else "email")
    assert len(got) == 3
    assert snapshots.verify_snapshot(snap, p, "patient_id").count() == 0


def test_typed_read_refuses_mismatched_files(spark, scratch):
    path = f"{scratch}/enc"
    spark.createDataFrame([("E1", 5)], "encounter_id string, patient_id int").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, schemas.RAW_ENCOUNTERS)
    ok = f"{scratch}/ok"
    spark.createDataFrame([], schemas.RAW_ENCOUNTERS).withColumn("extra", F.lit(1)).write.parquet(ok)
    assert read_table(spark, ok, schemas.RAW_ENCOUNTERS).columns == schemas.RAW_ENCOUNTERS.fieldNames()


def test_csv_keeps_padded_and_blank_text(spark, scratch):
    from wardflow.sources.sinks import export_csv

    rows = spark.createDataFrame([(1, "  padded "), (2, " "), (3, ""), (4, None)], "id int, t string")
    assert sorted(map(tuple, export_csv(rows, f"{scratch}/padded").collect())) == sorted(map(tuple, rows.collect()))


def test_failed_move_leaves_the_earlier_table(spark, scratch, monkeypatch):
    import pytest

    from wardflow.sources import sinks

    path, real = f"{scratch}/kept", sinks.rename_path
    sinks.replace_table(spark.range(3), path)
    monkeypatch.setattr(sinks, "rename_path", lambda s, a, b: False if ".incoming-" in a else real(s, a, b))
    with pytest.raises(OSError):
        sinks.replace_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3


def test_removal_of_old_versions_can_stop_and_go_on(spark, scratch, monkeypatch):
    path = f"{scratch}/fact"
    snapshot = f"{scratch}/fact.snapshot"
    spark.range(9).write.parquet(snapshot)
    spark.range(7).write.parquet(f"{path}.previous-other-process")
    for n in (1, 2, 3):
        sinks.replace_table(spark.range(n), path)
    with pytest.raises(Exception):
        sinks.replace_table(spark.range(4).select(F.raise_error(F.lit("broken off")).cast("long").alias("id")), path)
    assert len(sinks.stored_versions(spark, path)) == 5
    real, deleted = config.delete_folder, []

    def stops_after_one(session, folder):
        if deleted:
            raise OSError("stopped")
        real(session, folder)
        deleted.append(folder)

    monkeypatch.setattr(config, "delete_folder", stops_after_one)
    with pytest.raises(OSError):
        sinks.remove_old_versions(spark, path)
    assert spark.read.parquet(path).count() == 3
    monkeypatch.setattr(config, "delete_folder", real)
    # What another process wrote is counted, but stays.
    assert sinks.remove_old_versions(spark, path) == 2 == sinks.remove_old_versions(spark, path)
    assert spark.read.parquet(path).count() == 3 and spark.read.parquet(snapshot).count() == 9


def test_removal_restores_a_table_whose_replacement_stopped(spark, scratch):
    path = f"{scratch}/fact"
    sinks.replace_table(spark.range(1), path)
    sinks.replace_table(spark.range(2), path)
    assert config.rename_path(spark, path, f"{path}.previous-99999999T000000")  # as if stopped before the new rows took their place
    assert sinks.remove_old_versions(spark, path) == 1 and spark.read.parquet(path).count() == 2


def test_typed_read_refuses_one_file_without_a_column(spark, scratch):
    rows = spark.createDataFrame([("W", 1)], "warehouse_name string, bytes_scanned long")
    rows.write.parquet(f"{scratch}/t")
    read_table(spark, f"{scratch}/t", rows.schema)
    rows.drop("bytes_scanned").write.mode("append").parquet(f"{scratch}/t")
    with pytest.raises(SchemaMismatch, match="bytes_scanned"):
        read_table(spark, f"{scratch}/t", rows.schema)


def test_csv_times_have_a_fraction_only_where_there_is_one(spark, scratch):
    rows = spark.sql("select timestamp_ntz'2024-01-02 10:00:00' as t union all select timestamp_ntz'2024-01-02 10:00:00.25'")
    back = sinks.export_csv(rows, f"{scratch}/times")
    assert sorted(r.value for r in spark.read.text(f"{scratch}/times").distinct().collect()) == ["2024-01-02 10:00:00", "2024-01-02 10:00:00.25", "t"]
    assert sorted(back.collect()) == sorted(rows.collect())


def test_restore_takes_the_newest_snapshot_before_the_damage(spark, scratch):
    root, live = f"{scratch}/snapshots", f"{scratch}/live"
    rows = lambda *found: spark.createDataFrame(list(found), "id int, name string")
    for day, found in (("2024-04-01", rows((1, "old"))), ("2024-05-01", rows((1, "a"), (2, None)))):
        snapshots.snapshot_table(found, root, day, "tester")
    snapshots.snapshot_table(rows((1, "late")), root, "2024-05-14 12:00:00", "tester")
    rows((7, "half")).write.parquet(f"{scratch}/half")
    broken = spark.read.parquet(f"{scratch}/half").withColumn("name", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception):
        snapshots.snapshot_table(broken, root, "2024-05-10", "tester")
    rows((1, "x"), (9, "invented")).write.parquet(live)
    before = spark.read.parquet(root).collect()
    for _ in range(2):
        restored = snapshots.restore_from_snapshot(spark, root, live, "2024-05-14 11:59:59", "id")
        assert restored.columns == ["id", "name"]
        assert sorted(map(tuple, restored.collect())) == [(1, "a"), (2, None)]
    with pytest.raises(snapshots.NoSnapshot):
        snapshots.restore_from_snapshot(spark, root, live, "2024-03-31", "id")
    assert spark.read.parquet(live).count() == 2
    assert sorted(spark.read.parquet(root).collect()) == sorted(before)
    snapshots.snapshot_table(rows((1, "a")).limit(0), root, "2024-06-01", "tester")
    assert snapshots.restore_from_snapshot(spark, root, live, "2024-06-02", "id").count() == 0
