"""Streams equal batch results across restarts, with copies, late rows and deletes."""

from pyspark.sql import functions as F

from wardflow import schemas
from wardflow.operators import changes, clinical, staging
from wardflow.sources.tables import load
from wardflow.streaming import io as sio
from wardflow.streaming import jobs


def _split(df, folder, parts, start=0):
    """Write ``df`` as ``parts`` files in scrambled row order, named after ``start``."""
    scrambled = df.repartition(parts, F.xxhash64(*df.columns[:2], F.lit(start)))
    for i in range(parts):
        scrambled.filter(F.spark_partition_id() == i).coalesce(1).write.mode("append").parquet(folder)
    return folder


def _late_changes(raw):
    """Redelivered copies plus, for deleted keys, a change with a smaller position."""
    copies = raw.filter(F.abs(F.xxhash64("_cdc_sequence")) % 10 == 0)
    deleted = raw.filter(F.col("_cdc_operation") == "DELETE").select("lab_result_id", "_cdc_sequence")
    stale = (raw.filter(F.col("_cdc_operation") == "INSERT").join(deleted.withColumnRenamed("_cdc_sequence", "_d"),
                                                                   "lab_result_id")
             .filter(F.col("_cdc_sequence") < F.col("_d")).drop("_d")
             .withColumn("_cdc_operation", F.lit("UPDATE")).withColumn("result_value", F.lit("revived?")))
    return copies.unionByName(stale)


def test_current_state_stream_survives_restart(spark, sf001, scratch):
    raw = load(spark, sf001, "raw_lab_results")
    src = f"{scratch}/src"
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    _split(first, src, 3)
    root = f"{scratch}/state"
    jobs.stream_current_state(spark, "raw_lab_results", src, root, max_files_per_trigger=1)
    _split(second.unionByName(_late_changes(raw)), src, 3, start=10)
    got = jobs.stream_current_state(spark, "raw_lab_results", src, root, max_files_per_trigger=1)
    want = changes.current_state(raw, "lab_result_id")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.filter(F.col("result_value") == "revived?").count() == 0


def test_staging_stream_writes_each_change_once(spark, sf001, scratch):
    src = {}
    for log in ("raw_patients", "raw_vital_signs"):
        raw = load(spark, sf001, log)
        a, b = raw.randomSplit([0.6, 0.4], seed=1)
        folder = f"{scratch}/{log}"
        _split(a, folder, 2)
        src[log] = folder
    root = f"{scratch}/staging"
    jobs.cdc_stream_to_staging(spark, src, root, max_files_per_trigger=1)
    for log in src:
        raw = load(spark, sf001, log)
        _, b = raw.randomSplit([0.6, 0.4], seed=1)
        _split(b.unionByName(raw.limit(50)), src[log], 2, start=5)
    counts = {r.table_name: r.row_count for r in jobs.cdc_stream_to_staging(spark, src, root, max_files_per_trigger=1).collect()}
    p = load(spark, sf001, "raw_patients")
    want = staging.stage_patients(p, "2024-06-30 23:30:00")
    assert counts["stg_patients"] == want.count()
    got = jobs.read_staging(spark, root, "raw_patients").drop("processed_timestamp")
    assert got.exceptAll(want.drop("processed_timestamp")).count() == 0
    vitals = staging.stage_vital_signs(load(spark, sf001, "raw_vital_signs"), "2024-06-30 23:30:00")
    assert counts["stg_vital_signs"] == vitals.count()


def test_retried_batch_is_not_written_twice(spark, scratch):
    write = sio.batch_writer(f"{scratch}/sink")
    batch = spark.range(10)
    write(batch, 0)
    write(batch, 0)
    write(batch, 1)
    assert sio.read_appended(spark, f"{scratch}/sink", batch.schema).count() == 20


def test_ed_census_counts_late_rows_in_their_hour(spark, sf001, scratch):
    enc = load(spark, sf001, "curated_encounters")
    src = f"{scratch}/enc"
    newer = enc.filter(F.col("encounter_date") >= "2024-03-01")
    older = enc.filter(F.col("encounter_date") < "2024-03-01")
    _split(newer, src, 2)
    root = f"{scratch}/census"
    jobs.stream_ed_census(spark, src, root, max_files_per_trigger=1)
    _split(older, src, 2, start=7)
    got = jobs.stream_ed_census(spark, src, root, max_files_per_trigger=1)
    want = clinical.census_by_hour(enc.filter(F.col("encounter_type") == "EMERGENCY"), "hour_start")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_critical_alerts_once_across_restarts(spark, sf001, scratch):
    labs = load(spark, sf001, "curated_lab_results")
    patients = load(spark, sf001, "curated_patients")
    src = f"{scratch}/labs"
    _split(labs, src, 2)
    root = f"{scratch}/alerts"
    jobs.stream_critical_alerts(spark, src, patients, root)
    _split(labs.filter(F.col("abnormal_flag") == "CRITICAL").limit(20), src, 1, start=3)
    got = jobs.stream_critical_alerts(spark, src, patients, root)
    some = patients.filter(F.xxhash64("patient_id") % 2 == 0)  # read before the other patients were added
    assert 0 < jobs.read_critical_alerts(spark, some, root).count() < got.count()
    want = clinical.critical_lab_alerts(labs, patients, "2000-01-01 00:00:00")
    assert got.count() == want.count() == got.select("lab_result_id").distinct().count()


def test_backfill_then_follow_matches_full_rebuild(spark, sf001, scratch):
    from wardflow.operators import facts

    src, rest = {}, {}
    for log in schemas.CHANGE_LOGS:
        raw = load(spark, sf001, log)
        a, b = raw.randomSplit([0.7, 0.3], seed=2)
        src[log] = _split(a, f"{scratch}/{log}", 2)
        rest[log] = b
    root = f"{scratch}/follow"
    jobs.backfill_then_follow(spark, src, root, "2024-06-30 23:30:00")
    for log, b in rest.items():
        _split(b, src[log], 1, start=4)
    counts = {r.table_name: r.row_count for r in jobs.backfill_then_follow(spark, src, root, "2024-06-30 23:30:00").collect()}
    for fact, (log, build) in facts.FACT_BUILDERS.items():
        assert counts[fact] == build(load(spark, sf001, log), "2024-06-30 23:30:00").count()
    got = jobs.read_fact(spark, root, "encounters_fact", "2024-06-30 23:30:00")
    want = facts.encounters_fact(load(spark, sf001, "raw_encounters"), "2024-06-30 23:30:00")
    assert got.exceptAll(want).count() == 0


def test_continuous_summary_refresh_follows_changes(spark, sf001, scratch):
    from wardflow.operators import facts

    root = f"{scratch}/summary"
    first = {log: raw.randomSplit([0.6, 0.4], seed=8) for log, raw in
             ((log, load(spark, sf001, log)) for log in jobs.SUMMARY_LOGS)}
    paths = {log: _split(parts[0], f"{scratch}/in_{log}", 1) for log, parts in first.items()}
    queries = jobs.start_patient_summary_refresh(spark, paths, root, trigger={"processingTime": "1 second"})
    try:
        for q in queries.values():
            q.processAllAvailable()
        for log, parts in first.items():
            _split(parts[1], paths[log], 1, start=3)
        for q in queries.values():
            q.processAllAvailable()
    finally:
        for q in queries.values():
            q.stop()
    got = spark.read.parquet(f"{root}/patient_summary").drop("summary_updated_at", "age")
    want = facts.patient_summary(*[load(spark, sf001, log) for log in jobs.SUMMARY_LOGS], "2024-06-30 23:30:00") \
        .drop("summary_updated_at", "age")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_staging_with_bounded_copy_delay(spark, sf001, scratch):
    raw = load(spark, sf001, "raw_vital_signs")
    src = _split(raw, f"{scratch}/v", 2)
    root = f"{scratch}/staging"
    for q in jobs.start_staging(spark, {"raw_vital_signs": src}, root, copies_within="3650 days").values():
        sio.run_to_end(q)
    got = jobs.read_staging(spark, root, "raw_vital_signs")
    assert got.count() == staging.stage_vital_signs(raw, "2024-06-30 23:30:00").count()


def test_rows_of_an_unfinished_batch_are_not_read(spark, sf001, scratch):
    raw = load(spark, sf001, "raw_lab_results")
    src = _split(raw, f"{scratch}/src", 3)
    root = f"{scratch}/state"
    jobs.stream_current_state(spark, "raw_lab_results", src, root, max_files_per_trigger=1)
    # What a crash leaves: a folder with some rows, but without the mark of a finished write.
    raw.limit(5).withColumn("_cdc_sequence", F.lit(10**12)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/state_raw_lab_results/batch_id=3")
    want = changes.current_state(raw, "lab_result_id")
    got = jobs.read_current_state(spark, root, "raw_lab_results")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    _split(_late_changes(raw), src, 1, start=5)
    got = jobs.stream_current_state(spark, "raw_lab_results", src, root)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_summary_follows_a_lab_that_moves_to_another_patient(spark, sf001, scratch):
    from wardflow.operators import facts

    as_of, root = "2024-06-30 23:30:00", f"{scratch}/summary"
    raw = {log: load(spark, sf001, log) for log in jobs.SUMMARY_LOGS}
    paths = {log: _split(rows, f"{scratch}/{log}", 1) for log, rows in raw.items()}
    jobs.patient_summary_refresh(spark, paths, root, as_of)
    lab = changes.current_state(raw["raw_lab_results"], "lab_result_id").orderBy("lab_result_id").limit(1)
    new = changes.current_state(raw["raw_patients"], "patient_id").where(F.col("patient_id") != lab.first().patient_id).agg(F.min("patient_id")).first()[0]
    moved = lab.withColumn("patient_id", F.lit(new)).withColumn("_cdc_sequence", F.lit(10**12).cast("long")).withColumn(
        "_cdc_operation", F.lit("UPDATE"))
    moved.write.mode("append").parquet(paths["raw_lab_results"])
    got = jobs.patient_summary_refresh(spark, paths, root, as_of).drop("summary_updated_at")
    raw["raw_lab_results"] = raw["raw_lab_results"].unionByName(moved)
    want = facts.patient_summary(*raw.values(), as_of).drop("summary_updated_at")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
