"""Labelled rows for the classifiers: which may be learned from, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1) of every document that may be learned from."""
    known = labels.where(F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", F.col(label).cast("int").alias("label"))
    return known.where(F.col("label").isin(0, 1)).distinct()


def training_labels(labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``doc_id`` and ``label`` of at most ``per_class`` documents of each class, picked by hash."""
    known, order = known_labels(labels, label), F.xxhash64("doc_id", F.lit(label))
    parts = [known.where(F.col("label") == i).orderBy(order, "doc_id").limit(per_class) for i in (0, 1)]
    return parts[0].unionByName(parts[1])
