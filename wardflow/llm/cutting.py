"""Packing by concatenation: documents laid end to end and cut into sequences of equal length.

Two passes give every document its place.  The first writes its token ids together with the number of tokens
before it in its partition.  The totals of the partitions, one number each, then give every partition its place
in the whole corpus.  The second pass cuts each document where a sequence ends; a document that crosses such a
border gives one piece on either side.  Only the very last sequence can be shorter than the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.llm.common import stored, tokenizer_file
from wardflow.llm.tokens import text_ids


def token_runs(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token ids of each document, with its partition and the tokens before it there.

    Returns ``doc_id``, ``part``, ``before``, ``doc_tokens`` and ``ids`` (little-endian, 32 bits each).
    """
    path = tokenizer or tokenizer_file("word_bpe_49k.json")
    schema = T.StructType([docs.schema["doc_id"]]).add("part", "integer").add("before", "long") \
        .add("doc_tokens", "long").add("ids", "binary")

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, ids, starts in text_ids(path).encode(batch.column(1)):
                n = len(starts) - 1
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, n), pa.array(np.full(n, part, np.int32)), pa.array(before + starts[:-1]),
                    pa.array(np.diff(starts)), pa.array([ids[a:b].tobytes() for a, b in zip(starts, starts[1:])], pa.binary()),
                ], names=schema.names)
                before += int(starts[-1])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(step, schema)


def cut_windows(docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """Pieces of ``docs`` in sequences of ``capacity`` tokens.

    Returns ``doc_id``, ``start`` (tokens of the document before the piece), ``length``, ``ids`` (little-endian, 32
    bits each), ``doc_tokens``, ``sequence_id`` (from 0) and ``offset`` (place in the sequence).  Each document ends
    with an id of its own, which is all that a null or empty text has.  Rows with equal or null ids stay separate
    documents, other columns are left out, and an empty table gives an empty result.

    The ids are stored once in the shared folder, so documents keep their places when a task is repeated.
    """
    runs = stored(token_runs(docs, tokenizer), "token-runs")
    totals = runs.groupBy("part").agg(F.sum("doc_tokens").alias("total")).orderBy("part").toPandas()
    places = docs.sparkSession.createDataFrame(
        list(zip(totals["part"].tolist(), (totals["total"].cumsum() - totals["total"]).tolist())), "part int, place long")

    begin = F.col("place") + F.col("before")
    end = begin + F.col("doc_tokens")

    def piece(sequence):
        start = F.greatest(sequence * capacity, "begin") - F.col("begin")
        length = F.least((sequence + 1) * capacity, "end") - F.col("begin") - start
        ids = F.substring("ids", (4 * start + 1).cast("int"), (4 * length).cast("int"))
        return F.struct(start.alias("start"), length.alias("length"), ids.alias("ids"), F.col("doc_tokens"),
                        sequence.alias("sequence_id"), ((F.col("begin") + start) % capacity).alias("offset"))

    numbers = F.sequence(F.floor(F.col("begin") / capacity), F.floor((F.col("end") - 1) / capacity))
    return (runs.join(F.broadcast(places), "part").withColumns({"begin": begin, "end": end})
            .select("doc_id", F.explode(F.transform(numbers, piece)).alias("piece")).select("doc_id", "piece.*"))


def sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id`` and the token ``ids`` of each sequence, ready for training."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(ordered, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"))
