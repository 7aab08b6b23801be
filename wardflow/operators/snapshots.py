"""Retained daily snapshots: write once per date, verify, report retention.

A snapshot is a Snappy Parquet folder ``<root>/snapshot_date=<date>``; the
write refuses an existing folder, so a second snapshot for a date fails and
the first stays as it was.  Immutability itself belongs to the storage
(object lock or write-once buckets); these jobs write, check and report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.config import list_folder, path_exists
from wardflow.functions import dates
from wardflow.sources.sinks import replace_table

BACKUP_COLUMNS = ("backup_id", "backup_timestamp", "backup_user", "retention_until")
RETENTION_MONTHS = 84


class SnapshotMismatch(AssertionError):
    """A snapshot read back differs from its source."""


class NoSnapshot(LookupError):
    """No finished snapshot is old enough to restore."""


def snapshot_path(root: str, as_of: str) -> str:
    return f"{root.rstrip('/')}/snapshot_date={dates.py_ts(as_of).date().isoformat()}"


def stamp_snapshot(df: DataFrame, as_of: str, user: str, months: int = RETENTION_MONTHS) -> DataFrame:
    """Source rows with backup id, time, user and retention date in front.

    The backup id is the snapshot date with the row's position in its scan
    task, so it is unique per row and a retried task reproduces it.
    """
    day = dates.py_ts(as_of).date().isoformat()
    return df.select(
        F.concat(F.lit(day + "-"), F.monotonically_increasing_id().cast("string")).alias("backup_id"),
        dates.ts(as_of).alias("backup_timestamp"),
        F.lit(user).alias("backup_user"),
        F.add_months(dates.as_of_date(as_of), months).alias("retention_until"),
        *df.columns)


def snapshot_table(df: DataFrame, root: str, as_of: str, user: str) -> DataFrame:
    """Write today's snapshot of ``df`` under ``root``; return the rows read back."""
    path = snapshot_path(root, as_of)
    stamp_snapshot(df, as_of, user).write.mode("errorifexists").option("compression", "snappy").parquet(path)
    return df.sparkSession.read.parquet(path)


def verify_snapshot(snapshot: DataFrame, other: DataFrame, key: str | Sequence[str],
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Keys ADDED to ``other``, MISSING from it, or CHANGED, with the changed columns.

    Only source columns are compared (backup columns are ignored); NULL
    equals NULL and text is compared exactly.  Equal keys give no row.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in (columns or other.columns) if c not in keys and c not in BACKUP_COLUMNS
            and c != "snapshot_date"]
    a = snapshot.select(*keys, *[F.col(c).alias(f"_a_{c}") for c in cols], F.lit(True).alias("_in_a"))
    b = other.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in cols], F.lit(True).alias("_in_b"))
    j = a.join(b, keys, "full_outer")
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(f"_a_{c}").eqNullSafe(F.col(f"_b_{c}")), F.lit(c)) for c in sorted(cols)]))
    status = (F.when(F.col("_in_a").isNull(), F.lit("ADDED"))
              .when(F.col("_in_b").isNull(), F.lit("MISSING"))
              .when(F.size(diffs) > 0, F.lit("CHANGED")))
    out = j.select(*keys, status.alias("status"),
                   F.when(status == F.lit("CHANGED"), F.array_join(diffs, ",")).alias("changed_columns"))
    return out.filter(F.col("status").isNotNull())


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """All snapshots under ``root`` with their ``snapshot_date``."""
    return spark.read.parquet(root)


def retention_report(snapshots: DataFrame, as_of: str, archive_after_days: int = 365) -> DataFrame:
    """Per snapshot date: rows, retention date, lock state and archive eligibility."""
    today = dates.as_of_date(as_of)
    per = snapshots.groupBy(F.col("snapshot_date").cast("date").alias("snapshot_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.max("retention_until").alias("retention_until"))
    return per.select(
        "snapshot_date", "row_count", "retention_until",
        (today < F.col("retention_until")).alias("locked"),
        (F.datediff(today, F.col("snapshot_date")) >= archive_after_days).alias("archive_eligible"))


def snapshot_and_verify(df: DataFrame, root: str, as_of: str, user: str, key: str,
                        fail_on_difference: bool = True) -> DataFrame:
    """Write today's snapshot, read it back and compare it with ``df``.

    Returns the differences, materialised; raises :class:`SnapshotMismatch`
    when there are any and ``fail_on_difference`` is set.
    """
    written = snapshot_table(df, root, as_of, user)
    diffs = verify_snapshot(written, df, key, df.columns)
    if fail_on_difference and not diffs.isEmpty():
        raise SnapshotMismatch(f"snapshot {snapshot_path(root, as_of)} differs from its source")
    return diffs


def newest_snapshot(spark: SparkSession, root: str, restore_to: str) -> DataFrame:
    """Source rows of the newest finished snapshot under ``root`` taken at or before ``restore_to``.

    Folders of broken writes are passed over.  A snapshot without rows holds no time, so it counts only from the
    day after its date on.  Raises :class:`NoSnapshot` when none is old enough.
    """
    limit = dates.py_ts(restore_to)
    taken = {path.rsplit("snapshot_date=", 1)[1]: path for path in list_folder(spark, root.rstrip("/")) if "/snapshot_date=" in path}
    for day in sorted(taken, reverse=True):
        if day > limit.date().isoformat() or not path_exists(spark, f"{taken[day]}/_SUCCESS"):
            continue
        rows = spark.read.parquet(taken[day])
        late = F.col("backup_timestamp") > dates.ts(restore_to)
        first = rows.select(late.alias("late")).first()
        if (first is None and day < limit.date().isoformat()) or (first is not None and not first.late):
            return rows.drop(*BACKUP_COLUMNS)
    raise NoSnapshot(f"no finished snapshot under {root} was taken at or before {restore_to}")


def restore_from_snapshot(spark: SparkSession, root: str, table: str, restore_to: str, key: str | Sequence[str]) -> DataFrame:
    """Replace the table at ``table`` by the newest snapshot taken at or before ``restore_to``; return its new rows.

    The rows are written beside the table and moved into place, so a restore that fails leaves the table as it
    was.  The restored table is then compared with its snapshot; a difference raises :class:`SnapshotMismatch`.
    The replaced content stays beside the table for an inquiry into the damage.
    """
    snapshot = newest_snapshot(spark, root, restore_to)
    restored = replace_table(snapshot, table)
    if not verify_snapshot(snapshot, restored, key).isEmpty():
        raise SnapshotMismatch(f"{table} differs from the snapshot it was restored from")
    return restored
