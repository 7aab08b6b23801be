"""Stream sources, idempotent per-batch sinks and their readers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wardflow.config import path_exists

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BATCH_COL = "batch_id"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet file stream with a declared schema.

    ``path`` is a folder of Parquet files, or one Parquet file, which is then
    read through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not _is_dir(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def batch_writer(root: str, shape: Callable[[DataFrame, int], DataFrame] | None = None,
                 after: Callable[[int], object] | None = None):
    """``foreachBatch`` function writing each micro-batch once into ``root/batch_id=<n>``.

    A folder already committed by an earlier attempt of the same batch is left
    as it is, so retries and restarts never write a batch twice.  ``after``
    runs once the batch is committed, for example to refresh what depends on it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{root}/{BATCH_COL}={batch_id}"
        if not path_exists(spark, f"{target}/_SUCCESS"):
            out = shape(batch, batch_id) if shape else batch
            out.write.mode("overwrite").parquet(target)
        if after is not None:
            after(batch_id)

    return write


def start(df: DataFrame, name: str, checkpoint: str, sink_root: str, mode: str = "append",
          shape: Callable[[DataFrame, int], DataFrame] | None = None, trigger: dict | None = None,
          after: Callable[[int], object] | None = None) -> StreamingQuery:
    """Start a checkpointed stream into per-batch folders.

    ``trigger`` defaults to ``availableNow`` (consume what is there, then stop);
    pass ``{"processingTime": "5 minutes"}`` to keep a target lag.
    """
    trigger = trigger or {"availableNow": True}
    return (df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
            .foreachBatch(batch_writer(sink_root, shape, after)).trigger(**trigger).start())


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def finished_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the completely written folders below ``root``; a write cut short leaves no ``_SUCCESS``."""
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(f"{root}/*/_SUCCESS")
    fs = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [mark.getPath().getParent().getName() for mark in fs.globStatus(marks) or []]


def _batch_ids(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(name.partition("=")[2]) for name in finished_folders(spark, root))


def read_batches(spark: SparkSession, root: str, schema: T.StructType, after: int = -1) -> DataFrame:
    """Committed batches of a sink later than batch ``after``, with their ``batch_id``; empty when none."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
    ids = [i for i in _batch_ids(spark, root) if i > after]
    if not ids:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", root).parquet(*[f"{root}/{BATCH_COL}={i}" for i in ids])


def read_appended(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows of an append sink."""
    return read_batches(spark, root, schema).drop(BATCH_COL)


def read_latest(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows of the newest batch of a complete-mode sink."""
    newest = max(_batch_ids(spark, root), default=0)
    return read_batches(spark, root, schema, after=newest - 1).drop(BATCH_COL)


def latest_versions(rows: DataFrame, key: str, order: str = "_cdc_sequence") -> DataFrame:
    """Per key the row with the greatest ``order``: a rank-1 window, limited inside each task."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return rows.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def read_upserts(spark: SparkSession, root: str, schema: T.StructType, key: str) -> DataFrame:
    """Current rows of an upsert sink: the latest change per key, without keys whose latest is a delete."""
    latest = latest_versions(read_appended(spark, root, schema), key)
    return latest.filter(F.col("_cdc_operation") != F.lit("DELETE"))
