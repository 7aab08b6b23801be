"""The text operators over the tables of a data folder, with production parameters.

Each job takes ``(spark, data_dir)`` and works on the whole table named in its docstring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import (
    bpe, collocations, cutting, extraction, licenses, overlap, packing, perplexity, ranking, sharding, toxicity, vectors,
    whitening,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in ``documents``, with its family."""
    return licenses.scan_licenses(table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE of ``documents`` and back, as digests per document."""
    return bpe.round_trip_digests(table(spark, data_dir, "documents"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of ``embeddings`` with a cosine of 0.95 or more."""
    return vectors.near_vectors(table(spark, data_dir, "embeddings"), 0.95)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` in 24 shards of equal row count along a Hilbert curve over source, language and size."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), "source", "lang")
    dimensions = [sharding.text_position("source"), sharding.text_position("lang"), F.col("size")]
    sharded = sharding.hilbert_shards(docs, dimensions, 24, ("text_crc32", "doc_id"))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                          F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "curve")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of ``documents``, learned from ``labels``."""
    return toxicity.toxicity_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def linked_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` that share 90 % of their three-word runs."""
    return overlap.linked_texts(table(spark, data_dir, "documents"), width=3, percent=90)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts of ``documents`` and whether rules and perplexity keep them."""
    return perplexity.quality_rules(table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of ``documents``, ranked by pairs from ``labels``."""
    return ranking.quality_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of the token pieces of ``documents`` in sequences of 4096 tokens."""
    return packing.pack_pieces(packing.token_pieces(table(spark, data_dir, "documents"), 4096), 4096)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of ``pages``."""
    return extraction.extract(table(spark, data_dir, "pages"))


def cut_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of ``documents`` laid end to end and cut into sequences of 2048 tokens."""
    pieces = cutting.cut_windows(table(spark, data_dir, "documents"), 2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language in ``documents`` whose words occur together most above chance."""
    return collocations.collocations(table(spark, data_dir, "documents"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened values of ``embeddings`` in steps of 1/64, one row per vector and leading component.

    Vectors that are null or hold null or non-finite entries are left out.
    """
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))  # no NaN is below infinity
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    vectors = table(spark, data_dir, "embeddings").select("vec_id", F.when(finite, steps).alias("steps"))
    white = whitening.whiten(vectors, "steps")
    values = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "value")
    return white.select("vec_id", "n", "deviation", "identity_error", values).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained", "identity_error")
