"""Table sinks: replace, append, export and clustered writes.

All writes are Spark writes of whole DataFrames, done in parallel by the
executors; nothing passes through the driver.  A failed write raises.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow import config
from wardflow.config import path_exists, rename_path

#: CSV options used for both writing and reading, so exports round-trip:
#: NULL is an empty unquoted field, the empty string is quoted, quotes are
#: doubled, and fields may span lines.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

#: Tables and folders beside them whose content this process wrote and is done with.  Nothing else is ever deleted.
_WRITTEN: set[str] = set()


def replace_table(df: DataFrame, path: str, cluster_by: Sequence[str] | None = None,
                  files: int | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the new content.

    The rows are written in full to a new sibling folder first; only then is
    the old folder moved aside (to ``<path>.previous-<stamp>``, kept) and the
    new one moved into place.  A failed write therefore leaves the earlier
    content complete and readable at ``path``.  With ``cluster_by`` the rows
    are stored range-partitioned and sorted by those columns, as
    :func:`write_clustered` does.
    """
    spark = df.sparkSession
    if cluster_by:
        df = clustered(df, cluster_by, files)
    stamp = _dt.datetime.now().strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    incoming = f"{path}.incoming-{stamp}"
    try:
        df.write.mode("errorifexists").parquet(incoming)
    finally:
        _WRITTEN.add(incoming)
    earlier = f"{path}.previous-{stamp}" if path_exists(spark, path) else None
    if earlier and not _move(spark, path, earlier):
        raise OSError(f"could not move the earlier content of {path} aside")
    if not _move(spark, incoming, path):
        if earlier:
            _move(spark, earlier, path)
        raise OSError(f"could not move the new content into {path}")
    return spark.read.parquet(path)


def _move(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a table's folder and keep in mind whether this process wrote it."""
    moved = rename_path(spark, source, target)
    if moved and source in _WRITTEN:
        _WRITTEN.remove(source)
        _WRITTEN.add(target)
    return moved


def stored_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the table at ``path``: its current version, earlier ones and remains of broken writes."""
    folder, _, name = path.rstrip("/").rpartition("/")
    beside = (f"{name}.previous-", f"{name}.incoming-")
    return sorted(p for p in config.list_folder(spark, folder) if (own := p[len(folder) + 1:]) == name or own.startswith(beside))


def remove_old_versions(spark: SparkSession, path: str) -> int:
    """Delete all but the current version of the table at ``path``; return the versions still stored.

    Should a replacement have stopped after it moved the current version
    aside, that one is moved back first, so the table stays readable whenever
    this stops, and running it again finishes the work.  Only folders that
    :func:`replace_table` wrote in this process are deleted.  Those of other
    processes stay and are counted, since their writes may still be going on.
    """
    earlier = [p for p in stored_versions(spark, path) if p.startswith(f"{path}.previous-")]
    if earlier and not path_exists(spark, path) and not _move(spark, earlier[-1], path):
        raise OSError(f"could not move {earlier[-1]} back to {path}")
    for old in stored_versions(spark, path):
        if old != path and old in _WRITTEN:
            config.delete_folder(spark, old)
            _WRITTEN.remove(old)
    return len(stored_versions(spark, path))


def append_rows(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path``; existing files are never touched."""
    df.write.mode("append").parquet(path)


def export_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write Snappy-compressed Parquet into a new folder and read it back."""
    df.write.mode("errorifexists").option("compression", "snappy").parquet(path)
    return df.sparkSession.read.parquet(path)


def export_csv(df: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Write headered CSV into a new folder and read it back with ``schema``.

    Times are written as ``yyyy-MM-dd HH:mm:ss``, with a fraction only where there is one.
    """
    times = {f.name: F.col(f.name).cast("string") for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)}
    schema = schema or df.schema
    df = df.withColumns(times) if times else df
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return read_csv(df.sparkSession, path, schema)


#: Marker for a quoted empty field while reading, so it stays apart from NULL.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read exported CSV: an unquoted empty field is NULL, a quoted one the empty string."""
    df = spark.read.schema(schema).options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARK).csv(path)
    return df.select(*[
        F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields])


def with_defaults(df: DataFrame, schema: T.StructType, defaults: Mapping[str, object]) -> DataFrame:
    """``df`` shaped to ``schema``: omitted columns take their default, else NULL."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            value = defaults.get(field.name)
            cols.append((value if hasattr(value, "alias") else F.lit(value)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def append_with_defaults(spark: SparkSession, path: str, rows: DataFrame | Sequence[dict],
                         schema: T.StructType, defaults: Mapping[str, object]) -> DataFrame:
    """Append rows that omit columns, filling each from ``defaults``; return the table.

    ``rows`` is a DataFrame or a short list of literal rows (dicts).
    """
    if not isinstance(rows, DataFrame):
        given = [f for f in schema.fields if any(f.name in r for r in rows)]
        rows = spark.createDataFrame([tuple(r.get(f.name) for f in given) for r in rows], T.StructType(given))
    append_rows(with_defaults(rows, schema, defaults), path)
    return spark.read.schema(schema).parquet(path)


def write_clustered(df: DataFrame, path: str, keys: Sequence[str], files_hint: int | None = None) -> DataFrame:
    """Store ``df`` range-partitioned and sorted by ``keys``; return the rows read back.

    Range partitioning puts each key range in its own files and sorting
    within them lets Parquet row-group statistics skip the rest, so a read
    filtered on the first key touches few files.
    """
    clustered(df, keys, files_hint).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def clustered(df: DataFrame, keys: Sequence[str], files: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted by ``keys``.

    Without ``files`` the range count follows ``spark.sql.shuffle.partitions``
    and adaptive execution merges small ranges, so file sizes track the data
    rather than the cluster size.
    """
    parted = df.repartitionByRange(files, *keys) if files else df.repartitionByRange(*keys)
    return parted.sortWithinPartitions(*keys)


def preview(df: DataFrame, key: str | Sequence[str], n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest key, so the sample is repeatable."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(*keys).limit(n)


def land_changes(rows: DataFrame, log_path: str, op: str = "INSERT", at: str | None = None) -> DataFrame:
    """Append ``rows`` to an append-only change log; return the appended rows.

    Each row is stamped with the operation, the change time and a log
    position above every position already in the log.  Positions come from
    the scan's own row ids, so a retried task reproduces them.
    """
    spark = rows.sparkSession
    start = 0
    if path_exists(spark, log_path):
        top = spark.read.parquet(log_path).agg(F.max("_cdc_sequence")).first()[0]
        start = (top or 0) + 1
    at_col = F.to_timestamp_ntz(F.lit(at)) if at else F.localtimestamp()
    stamped = rows.select(
        "*",
        at_col.cast("timestamp_ntz").alias("_cdc_timestamp"),
        F.lit(op).alias("_cdc_operation"),
        (F.lit(start) + F.monotonically_increasing_id()).cast("bigint").alias("_cdc_sequence"))
    append_rows(stamped, log_path)
    return spark.read.parquet(log_path).filter(F.col("_cdc_sequence") >= start)
