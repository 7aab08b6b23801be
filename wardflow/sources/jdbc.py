"""Bulk backfill of a source database's current tables, read in key ranges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def key_range_predicates(key: str, boundaries: Sequence[str]) -> list[str]:
    """``WHERE`` clauses splitting a text key at sorted ``boundaries`` into disjoint ranges."""
    quoted = ["'" + b.replace("'", "''") + "'" for b in boundaries]
    preds = []
    for i in range(len(quoted) + 1):
        parts = []
        if i > 0:
            parts.append(f"{key} >= {quoted[i - 1]}")
        if i < len(quoted):
            parts.append(f"{key} < {quoted[i]}")
        preds.append(" AND ".join(parts) if parts else "1 = 1")
    preds.append(f"{key} IS NULL")
    return preds


def read_source_snapshot(spark: SparkSession, url: str, table: str, key: str,
                         bounds: tuple[int, int] | Sequence[str], partitions: int = 64,
                         properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``table`` over JDBC, one partition per key range.

    ``bounds`` is ``(lower, upper)`` for a numeric key, split into
    ``partitions`` ranges by Spark, or a sorted list of text boundaries, one
    range per gap.  Every range is its own query, so executors read in
    parallel and no range is read twice.
    """
    props = dict(properties or {})
    if len(bounds) == 2 and all(isinstance(b, int) for b in bounds):
        return spark.read.jdbc(url, table, column=key, lowerBound=bounds[0], upperBound=bounds[1],
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, predicates=key_range_predicates(key, list(bounds)), properties=props)
