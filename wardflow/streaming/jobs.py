"""Streaming jobs: staging, current state, census, alerts, identifier scan, refreshes.

Every job takes the input locations, a working root for its checkpoints and
sinks, and a trigger.  The default trigger, ``availableNow``, consumes all
input present and stops, which also serves as the bounded initial load; a
``processingTime`` trigger keeps the target lag (5 minutes for staging,
15 for the patient summary, 1 for the dashboard cache).  Running a job again
on the same root resumes from its checkpoints.
"""

from __future__ import annotations

import itertools
import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow import schemas
from wardflow.functions import dates, phi
from wardflow.functions.text import full_name
from wardflow.operators import changes, facts
from wardflow.operators.staging import STAGERS
from wardflow.parallel import run_concurrently
from wardflow.sources.sinks import remove_old_versions, replace_table
from wardflow.streaming.io import (
    read_appended, read_latest, read_stream, read_upserts, run_to_end, start, use_disk_backed_state,
)

STAGE_LAG = {"processingTime": "5 minutes"}
SUMMARY_LAG = {"processingTime": "15 minutes"}


def _paths(root: str, name: str) -> tuple[str, str]:
    return f"{root}/_checkpoints/{name}", f"{root}/{name}"


# -- staging -----------------------------------------------------------------

def start_staging(spark: SparkSession, log_paths: Mapping[str, str], root: str, trigger: dict | None = None,
                  max_files_per_trigger: int | None = None, copies_within: str | None = None) -> dict:
    """One checkpointed stream per change log into its staging table.

    Upserts are deduplicated on the log position in RocksDB-backed state,
    so a change delivered twice, in any micro-batch, is staged once.  By
    default every position stays in state; when redelivered copies are known
    to arrive within a bounded delay of their change time, ``copies_within``
    (for example ``"2 days"``) lets state older than that be dropped.
    """
    use_disk_backed_state(spark)
    queries = {}
    for log, path in log_paths.items():
        table, shape = STAGERS[log]
        s = read_stream(spark, path, schemas.TABLES[log], max_files_per_trigger)
        ups = changes.filter_upserts(s)
        if copies_within:
            event_time = "_cdc_event_time"
            ups = (ups.withColumn(event_time, F.col("_cdc_timestamp").cast("timestamp"))
                   .withWatermark(event_time, copies_within)
                   .dropDuplicatesWithinWatermark([changes.SEQ]).drop(event_time))
            rows = ups
        else:
            rows = ups.dropDuplicates([changes.SEQ])
        cp, sink = _paths(root, table)
        queries[table] = start(rows, f"stage_{table}", cp, sink, "append",
                               shape=lambda b, _i, fn=shape: fn(b, F.localtimestamp()), trigger=trigger)
    return queries


def staging_schema(spark: SparkSession, log: str):
    _, shape = STAGERS[log]
    empty = spark.createDataFrame([], schemas.TABLES[log])
    return shape(empty, F.localtimestamp()).schema


def read_staging(spark: SparkSession, root: str, log: str) -> DataFrame:
    table, _ = STAGERS[log]
    return read_appended(spark, f"{root}/{table}", staging_schema(spark, log))


def cdc_stream_to_staging(spark: SparkSession, log_paths: Mapping[str, str], root: str,
                          trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the five staging streams; return rows per staging table."""
    queries = start_staging(spark, log_paths, root, trigger, max_files_per_trigger)
    if not trigger or "availableNow" in trigger:
        for q in queries.values():
            run_to_end(q)
    counts = [(STAGERS[log][0], read_staging(spark, root, log).count()) for log in log_paths]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# -- current state ------------------------------------------------------------

def start_current_state(spark: SparkSession, log: str, path: str, root: str, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None, after: Callable[[int], object] | None = None):
    """Stream a change log into an upsert sink of the latest change per key.

    Each batch is reduced to its latest change per key and appended, delete
    markers included; reads pick the latest over all batches.  So a delete
    consumed earlier still beats a later-arriving change with a smaller
    sequence, across restarts, without any streaming state.  ``after`` runs
    once a batch is stored.
    """
    key = schemas.LOG_KEYS[log]
    s = read_stream(spark, path, schemas.TABLES[log], max_files_per_trigger)
    cp, sink = _paths(root, f"state_{log}")
    return start(s, f"state_{log}", cp, sink, "append", trigger=trigger, after=after,
                 shape=lambda batch, _id: changes.latest_per_key(batch, key))


def read_current_state(spark: SparkSession, root: str, log: str) -> DataFrame:
    """Live rows of a streamed change log: latest per key, deletes hidden."""
    return read_upserts(spark, f"{root}/state_{log}", schemas.TABLES[log], schemas.LOG_KEYS[log])


def stream_current_state(spark: SparkSession, log: str, path: str, root: str, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    run_to_end(start_current_state(spark, log, path, root, trigger, max_files_per_trigger))
    return read_current_state(spark, root, log)


def backfill_then_follow(spark: SparkSession, log_paths: Mapping[str, str], root: str, as_of: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """First run loads all history; later runs on the same root apply only new changes.

    A run writes only the changed keys.  The facts are resolved when they are
    read (:func:`read_fact`), so they always equal a full rebuild over
    everything consumed so far.
    """
    queries = [start_current_state(spark, log, path, root, None, max_files_per_trigger) for log, path in log_paths.items()]
    for q in queries:
        run_to_end(q)
    tasks = {fact: read_fact(spark, root, fact, as_of).count
             for fact, (log, _) in facts.FACT_SHAPERS.items() if log in log_paths}
    live = run_concurrently(tasks)
    return spark.createDataFrame([(f, live[f]) for f in tasks], "table_name string, row_count bigint")


def read_fact(spark: SparkSession, root: str, fact: str, as_of: str) -> DataFrame:
    """A fact table over the live rows of its streamed change log."""
    log, shape = facts.FACT_SHAPERS[fact]
    return shape(read_current_state(spark, root, log), as_of)


SUMMARY_LOGS = ("raw_patients", "raw_encounters", "raw_prescriptions", "raw_lab_results")

def refresh_patient_summary(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    """Recompute the patient summary from the streamed state and replace the stored one."""
    current = [read_current_state(spark, root, log) for log in SUMMARY_LOGS]
    return _refreshed(facts.summarize_patients(*current, as_of, updated_at=F.localtimestamp()), f"{root}/patient_summary")


def _refreshed(df: DataFrame, path: str) -> DataFrame:
    """Replace the stored result of a job that does so again and again, keeping no earlier version."""
    stored = replace_table(df, path)
    remove_old_versions(df.sparkSession, path)
    return stored


def patient_summary_refresh(spark: SparkSession, log_paths: Mapping[str, str], root: str, as_of: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the four logs, then bring the summary up to date."""
    queries = [start_current_state(spark, log, log_paths[log], root, None, max_files_per_trigger) for log in SUMMARY_LOGS]
    for q in queries:
        run_to_end(q)
    return refresh_patient_summary(spark, root, as_of)


def start_patient_summary_refresh(spark: SparkSession, log_paths: Mapping[str, str], root: str,
                                  trigger: dict | None = None) -> dict:
    """Keep the patient summary current: four log streams, each refreshing it after a batch.

    With the default 15-minute trigger a change reaches the summary within one
    trigger interval plus one refresh.  Refreshes wait for one another, and one that finds all batches
    covered by an earlier refresh does nothing.  Pair with :func:`start_clock` calling
    :func:`refresh_patient_summary` once a day, so ages follow the date.
    """
    lock, waiting = threading.Lock(), itertools.count(1)
    newest = covered = 0

    def after(_batch_id: int) -> None:
        nonlocal newest, covered
        mine = newest = next(waiting)
        with lock:
            if mine > covered:
                upto = newest
                refresh_patient_summary(spark, root, dates.py_ts_now())
                covered = upto

    return {log: start_current_state(spark, log, log_paths[log], root, trigger or SUMMARY_LAG, after=after)
            for log in SUMMARY_LOGS}


def start_clock(spark: SparkSession, name: str, refresh: Callable[[], object], checkpoint: str, interval: str = "1 day"):
    """Call ``refresh`` once per ``interval`` from a rate-source stream, whether or not anything has changed."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return (ticks.writeStream.queryName(name).option("checkpointLocation", checkpoint)
            .foreachBatch(lambda _df, _id: refresh()).trigger(processingTime=interval).start())


# -- clinical streams -----------------------------------------------------------

def _census_parts(batch: DataFrame, _batch_id: int) -> DataFrame:
    """One micro-batch reduced to visits and stay sums per (arrival hour, patient)."""
    stay = F.when(F.col("discharge_date").isNotNull(),
                  dates.minute_diff(F.col("encounter_date"), F.col("discharge_date")))
    ed = batch.filter(F.col("encounter_type") == F.lit("EMERGENCY"))
    return ed.groupBy(dates.trunc_hour(F.col("encounter_date")).alias("hour_start"), "patient_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("visits"),
        F.sum(stay).cast("bigint").alias("stay_minutes"),
        F.count(stay).cast("bigint").alias("stays"))


CENSUS_PART_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampNTZType()), T.StructField("patient_id", T.StringType()),
    T.StructField("visits", T.LongType()), T.StructField("stay_minutes", T.LongType()), T.StructField("stays", T.LongType()),
])


def read_ed_census(spark: SparkSession, root: str) -> DataFrame:
    """The census from the stored parts: patients counted once per hour across batches."""
    parts = read_appended(spark, f"{root}/ed_census_parts", CENSUS_PART_SCHEMA)
    per_patient = parts.groupBy("hour_start", "patient_id").agg(
        F.sum("visits").alias("visits"), F.sum("stay_minutes").alias("stay_minutes"), F.sum("stays").alias("stays"))
    out = per_patient.groupBy("hour_start").agg(
        F.sum("visits").cast("bigint").alias("ed_visits"),
        F.count(F.lit(1)).cast("bigint").alias("unique_patients"),
        F.sum("stay_minutes").alias("_m"), F.sum("stays").alias("_n"))
    return out.select("hour_start", "ed_visits", "unique_patients",
                      F.try_divide(F.col("_m").cast("double"), F.col("_n").cast("double")).alias("avg_length_of_stay_minutes"))


def stream_ed_census(spark: SparkSession, encounters_path: str, root: str, trigger: dict | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Emergency visits, patients and mean stay per arrival hour, kept as encounters arrive.

    Each micro-batch is reduced to partial sums per (hour, patient) and
    appended; the census adds them up per hour, counting each patient once.
    Nothing is kept in streaming state, so a row arriving after rows of
    later hours still lands in its own hour, and a busy hour is spread over
    tasks instead of being held as one set of patients.
    """
    s = read_stream(spark, encounters_path, schemas.CURATED_ENCOUNTERS, max_files_per_trigger)
    cp, sink = _paths(root, "ed_census_parts")
    q = start(s, "ed_census", cp, sink, "append", shape=_census_parts, trigger=trigger)
    if not trigger or "availableNow" in trigger:
        run_to_end(q)
    return read_ed_census(spark, root)


def stream_critical_alerts(spark: SparkSession, labs_path: str, patients: DataFrame, root: str,
                           trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert per critical lab result, with the patient's name and phone.

    Critical results are stored as they arrive.  Reading the alerts removes
    what was delivered again and joins names and phones, so the stream keeps
    no state, and a patient who is added later gets theirs too.
    """
    s = read_stream(spark, labs_path, schemas.CURATED_LAB_RESULTS, max_files_per_trigger)
    crit = s.filter(F.col("abnormal_flag") == F.lit("CRITICAL"))
    cp, sink = _paths(root, "critical_labs")
    q = start(crit, "critical_labs", cp, sink, "append", trigger=trigger)
    if not trigger or "availableNow" in trigger:
        run_to_end(q)
    return read_critical_alerts(spark, patients, root)


def read_critical_alerts(spark: SparkSession, patients: DataFrame, root: str) -> DataFrame:
    """Alerts for the critical results stored so far whose patient is in ``patients``."""
    labs = read_appended(spark, f"{root}/critical_labs", schemas.CURATED_LAB_RESULTS).dropDuplicates(["lab_result_id"])
    who = patients.select("patient_id", "first_name", "last_name", "phone")
    return labs.join(who, "patient_id").select(
        "lab_result_id", "patient_id", full_name(F.col("first_name"), F.col("last_name")).alias("patient_name"),
        "phone", "test_name", "result_value", "result_unit", "reference_range", "test_date",
        F.lit("CRITICAL").alias("alert_level"))


def stream_phi_scan(spark: SparkSession, encounters_path: str, root: str, columns=("chief_complaint", "diagnosis_description"),
                    trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Identifier hits per column and kind, kept up to date as encounter rows arrive."""
    s = read_stream(spark, encounters_path, schemas.CURATED_ENCOUNTERS, max_files_per_trigger)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(k).alias("kind"),
                               phi.count_hits(F.col(c), k, phi.may_contain(F.col(c), k)).alias("hits"))
                      for c in columns for k in phi.PHI_KINDS])
    agg = s.select(F.explode(pairs).alias("_p")).groupBy("_p.column_name", "_p.kind").agg(
        F.count_if(F.col("_p.hits") > 0).cast("bigint").alias("rows_with_hits"),
        F.sum("_p.hits").cast("bigint").alias("hits"))
    cp, sink = _paths(root, "phi_scan")
    q = start(agg, "phi_scan", cp, sink, "complete", trigger=trigger)
    if not trigger or "availableNow" in trigger:
        run_to_end(q)
    return read_latest(spark, sink, agg.schema)


# -- dashboard cache -------------------------------------------------------------

def refresh_dashboard_cache(patients: DataFrame, encounters: DataFrame, target: str) -> DataFrame:
    """Recount the encounters of every patient id as they are now and replace the stored counts."""
    counts = encounters.where("patient_id is not null").groupBy("patient_id").agg(
        F.count_distinct("encounter_id").alias("encounter_count"))
    _refreshed(counts, target)
    return read_dashboard_cache(patients, target)


def read_dashboard_cache(patients: DataFrame, target: str) -> DataFrame:
    """The cached encounter count of each of ``patients``, 0 when there is none."""
    counts = patients.sparkSession.read.parquet(target)
    return patients.select("patient_id").join(counts, "patient_id", "left").select(
        "patient_id", F.coalesce("encounter_count", F.lit(0)).cast("bigint").alias("encounter_count"))


def start_dashboard_cache(spark: SparkSession, load_patients: Callable[[], DataFrame], load_encounters: Callable[[], DataFrame],
                          target: str, checkpoint: str, interval: str = "1 minute"):
    """Refresh the cache once per ``interval``.

    It runs on a clock and counts anew each time, reading two columns.  New
    files alone wouldn't tell of encounters that were removed or moved to
    another patient.
    """
    return start_clock(spark, "dashboard_cache", lambda: refresh_dashboard_cache(load_patients(), load_encounters(), target),
                       checkpoint, interval)


__all__ = [
    "backfill_then_follow", "cdc_stream_to_staging", "patient_summary_refresh", "refresh_dashboard_cache",
    "start_clock", "start_dashboard_cache", "stream_critical_alerts", "stream_current_state",
    "stream_ed_census", "stream_phi_scan",
]
