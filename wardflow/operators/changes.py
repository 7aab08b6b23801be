"""Change-log operators: upserts, current state, pending changes, validation.

A change log holds one row per change: the entity columns, ``_cdc_timestamp``,
``_cdc_operation`` (INSERT, UPDATE or DELETE) and ``_cdc_sequence``, the log
position.  Only the sequence orders changes; rows sharing a sequence are
identical redeliveries.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions import dates

SEQ = "_cdc_sequence"
OP = "_cdc_operation"
UPSERT_OPS = ("INSERT", "UPDATE")
VALID_OPS = ("INSERT", "UPDATE", "DELETE")


def filter_upserts(changes: DataFrame) -> DataFrame:
    """Rows whose operation is exactly INSERT or UPDATE; copies are kept."""
    return changes.filter(F.col(OP).isin(*UPSERT_OPS))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per log position: redelivered copies collapse to one.

    Rows sharing a position are identical copies, so a hash-based distinct
    over the rows gives one row per position without sorting.
    """
    return changes.distinct()


def latest_per_key(changes: DataFrame, key: str, columns: list[str] | None = None) -> DataFrame:
    """Per key, the row with the greatest sequence among valid operations.

    DELETE rows are kept so callers can honour delete markers.  The choice is
    a rank-1 window per key, which Spark limits inside each task before the
    shuffle: each task sends at most one row per key, however many versions,
    copies or hot keys it holds.
    ``columns`` limits the carried columns (key and change metadata are always
    kept): the chosen row travels whole through the shuffle, so reports that
    need a few columns should name them.
    """
    cols = changes.columns if columns is None else list(dict.fromkeys([key, *columns, OP, SEQ]))
    valid = changes.filter(F.col(OP).isin(*VALID_OPS)).select(*cols)
    w = Window.partitionBy(key).orderBy(F.col(SEQ).desc())
    return valid.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def current_state(changes: DataFrame, key: str, columns: list[str] | None = None) -> DataFrame:
    """Latest live version of each key; keys whose latest change is DELETE are dropped."""
    return latest_per_key(changes, key, columns).filter(F.col(OP) != F.lit("DELETE"))


def pending_changes(logs: Mapping[str, DataFrame], consumed: Mapping[str, int] | None = None) -> DataFrame:
    """Distinct unconsumed log positions per log, plus a ``TOTAL`` row."""
    consumed = consumed or {}
    per_log = None
    for name, df in logs.items():
        seq = F.col(SEQ)
        cond = seq > F.lit(consumed[name]) if consumed.get(name) is not None else F.lit(True)
        part = df.filter(cond).agg(F.count_distinct(seq).alias("pending_changes")).select(
            F.lit(name).alias("stream_name"), F.col("pending_changes").cast("bigint"))
        per_log = part if per_log is None else per_log.unionByName(part)
    total = per_log.agg(F.sum("pending_changes").cast("bigint").alias("pending_changes")).select(
        F.lit("TOTAL").alias("stream_name"), F.coalesce("pending_changes", F.lit(0)).cast("bigint").alias("pending_changes"))
    return per_log.unionByName(total)


def stream_status(
    logs: Mapping[str, DataFrame],
    offsets: Mapping[str, tuple[int | None, str | None]] | None,
    as_of: str,
    retention_days: int = 14,
) -> DataFrame:
    """Per log: whether unconsumed changes exist and whether the position is stale.

    ``offsets`` maps a log name to ``(consumed_sequence, consumed_at)``; an
    absent entry means never consumed.
    """
    offsets = offsets or {}
    out = None
    for name, df in logs.items():
        seq_pos, consumed_at = offsets.get(name, (None, None))
        top = df.agg(F.max(SEQ).alias("top"), F.count(F.lit(1)).alias("n"))
        if seq_pos is None:
            has_data = F.col("n") > 0
        else:
            has_data = F.coalesce(F.col("top") > F.lit(seq_pos), F.lit(False))
        if consumed_at is None:
            stale_after = F.lit(None).cast("timestamp_ntz")
        else:
            stale_after = dates.ts(dates.py_ts(consumed_at) + _dt.timedelta(days=retention_days))
        part = top.select(
            F.lit(f"{name}_stream").alias("stream_name"),
            F.lit(name).alias("table_name"),
            has_data.alias("has_data"),
            (stale_after < dates.ts(as_of)).alias("stale"),
            stale_after.alias("stale_after"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def validate_change_logs(logs: Mapping[str, DataFrame], keys: Mapping[str, str]) -> tuple[DataFrame, DataFrame]:
    """Rule checks per log, and the quarantined rows with an unusable operation.

    Returns ``(report, quarantine)``.  The quarantine holds each bad row as
    JSON with its log name, so logs of different shapes share one table.
    """
    patient_ids = logs["raw_patients"].select("patient_id").distinct() if "raw_patients" in logs else None
    report = None
    quarantine = None
    for name, df in logs.items():
        key = keys[name]
        good = F.col(OP).isin(*VALID_OPS)
        bad = F.coalesce(~good, F.lit(True))
        stats = df.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_distinct(SEQ).alias("distinct_changes"),
            F.count_if(bad).alias("bad_operation"),
        )
        per_key = df.groupBy(key).agg(
            F.max(F.coalesce(good, F.lit(False)).cast("int")).alias("g"),
            F.max((F.col(OP) == F.lit("INSERT")).cast("int")).alias("i"),
        ).agg(F.count_if((F.col("g") == 1) & (F.coalesce(F.col("i"), F.lit(0)) == 0)).alias("keys_without_insert"))
        parts = [stats, per_key]
        if name != "raw_patients" and patient_ids is not None:
            parts.append(df.select("patient_id").join(patient_ids, "patient_id", "left_anti").agg(
                F.count(F.lit(1)).alias("orphan_rows")))
        merged = parts[0].withColumn("table_name", F.lit(name))
        for extra in parts[1:]:
            merged = merged.unionByName(extra.withColumn("table_name", F.lit(name)), allowMissingColumns=True)
        merged = merged.groupBy("table_name").agg(*[
            F.max(c).alias(c) for c in ("rows_read", "distinct_changes", "bad_operation", "keys_without_insert", "orphan_rows")
            if c in merged.columns])
        if "orphan_rows" not in merged.columns:
            merged = merged.withColumn("orphan_rows", F.lit(0))
        part = merged.select(
            "table_name",
            F.col("rows_read").cast("bigint"),
            F.col("distinct_changes").cast("bigint"),
            (F.col("rows_read") - F.col("distinct_changes")).cast("bigint").alias("duplicate_copies"),
            F.col("bad_operation").cast("bigint"),
            F.col("orphan_rows").cast("bigint"),
            F.col("keys_without_insert").cast("bigint"),
        )
        report = part if report is None else report.unionByName(part)
        q = df.filter(bad).select(
            F.lit(name).alias("table_name"), F.col(SEQ), F.to_json(F.struct(*df.columns)).alias("row_json"))
        quarantine = q if quarantine is None else quarantine.unionByName(q)
    return report, quarantine


def record_history(changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Every version of each record with its period of validity.

    Columns: the key, ``version`` (from 1), ``columns`` unchanged, ``valid_from``, ``valid_to`` and ``is_current``.

    An insert or update opens a version, unless the open version has the same
    ``columns``.  The next version or a delete closes it, and a change after a
    delete always opens a new one.  Changes are ordered by log position alone;
    copies and unusable operations don't count.  Everything is worked out over
    one ordering of each key's changes, so the log is shuffled once.
    """
    w = Window.partitionBy(key).orderBy(SEQ)
    valid = changes.filter(F.col(OP).isin(*VALID_OPS)).select(
        key, F.struct(*columns).alias("_now"), (F.col(OP) == "DELETE").alias("_gone"), "_cdc_timestamp", SEQ)
    once = valid.withColumn("_copied", F.lag(SEQ).over(w)).filter(~F.col(SEQ).eqNullSafe(F.col("_copied")))
    seen = once.withColumns({"_before": F.lag("_now").over(w), "_was_gone": F.coalesce(F.lag("_gone").over(w), F.lit(True))})
    # Deletes of what isn't there and updates that change nothing are no events.
    events = seen.filter(F.when(F.col("_gone") | F.col("_was_gone"), F.col("_gone") != F.col("_was_gone"))
                         .otherwise(~F.col("_now").eqNullSafe(F.col("_before"))))
    numbered = events.select(
        "*", F.count_if(~F.col("_gone")).over(w).alias("version"), F.lead("_cdc_timestamp").over(w).alias("valid_to"),
        F.lead(SEQ).over(w).isNull().alias("is_current"))
    return numbered.filter(~F.col("_gone")).select(
        key, "version", *[F.col("_now")[c].alias(c) for c in columns], F.col("_cdc_timestamp").alias("valid_from"),
        "valid_to", "is_current")


def evolve_schema(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Union of changes written before and after a source column was added.

    Older rows get NULL in the new column; columns are matched by name.
    """
    return older.unionByName(newer, allowMissingColumns=True)


def target_lag_report(refresh_log: DataFrame, as_of: str) -> DataFrame:
    """How long each maintained table held data older than its target lag allows, up to ``as_of``.

    From one refresh to the next a table holds data as of the refresh's
    ``data_timestamp``.  It is late once more time than the refresh's own target
    lag has passed since then; a lag in words that can't be read is never
    exceeded.  Copies of a refresh count once.
    """
    keys = ["schema_name", "name"]
    w = Window.partitionBy(*keys).orderBy("last_refresh_time")
    begin = dates.micros(F.col("last_refresh_time"))
    lag = F.regexp_extract(F.upper("target_lag"), r"^([0-9]+)\s+(SECOND|MINUTE|HOUR|DAY)S?$", 1).try_cast("bigint")
    unit = F.regexp_extract(F.upper("target_lag"), r"(SECOND|MINUTE|HOUR|DAY)S?$", 1)
    seconds = F.when(unit == "SECOND", 1).when(unit == "MINUTE", 60).when(unit == "HOUR", 3600).otherwise(86_400)
    periods = refresh_log.filter(F.col("last_refresh_time") <= dates.ts(as_of)).dropDuplicates([*keys, "last_refresh_time"]).select(
        *keys, begin.alias("begin"), F.coalesce(F.lead(begin).over(w), dates.micros(dates.ts(as_of))).alias("end"),
        (dates.micros(F.coalesce("data_timestamp", "last_refresh_time")) + lag * seconds * 1_000_000).alias("due"))
    late = F.greatest(F.coalesce(F.col("end") - F.greatest("begin", "due"), F.lit(0)), F.lit(0))
    late = F.when(F.col("due").isNull(), 0).otherwise(late)
    return periods.withColumn("late", late).groupBy(*keys).agg(
        F.count("*").alias("refreshes"), (F.sum(F.col("end") - F.col("begin")) / 1e6).alias("observed_seconds"),
        (F.sum("late") / 1e6).alias("late_seconds"), F.count_if(F.col("late") > 0).alias("late_refreshes"),
        F.try_divide(F.sum("late"), F.sum(F.col("end") - F.col("begin"))).alias("late_share"))


def refresh_status(refresh_log: DataFrame, as_of: str, stale_after_minutes: int = 30) -> DataFrame:
    """The latest refresh of each maintained table up to ``as_of``, and whether the table is stale by then.

    Later refreshes don't count, and a table without an earlier one has no row.  STALE means that more than
    ``stale_after_minutes`` minute boundaries have passed since.
    """
    keys = ("schema_name", "name")
    columns = [c for c in refresh_log.columns if c not in keys]
    latest = refresh_log.filter(F.col("last_refresh_time") <= dates.ts(as_of)).groupBy(*keys).agg(
        F.max_by(F.struct(*columns), "last_refresh_time").alias("_latest")).select(*keys, "_latest.*")
    minutes = dates.minute_diff(F.col("last_refresh_time"), dates.ts(as_of))
    return latest.select(*refresh_log.columns, minutes.alias("minutes_since_refresh"),
                         F.when(minutes > stale_after_minutes, "STALE").otherwise("FRESH").alias("status"))
