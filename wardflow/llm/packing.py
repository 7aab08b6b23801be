"""Packing documents into fixed-length training sequences by best-two-fit.

Each sequence is filled greedily: the longest piece that still fits goes in, until none fits.  Then
the sequence's shortest piece is taken out again if two unpacked pieces together fill its place and
the gap more tightly.  Pieces are dealt at random into groups of bounded size and each group is
packed on its own, so no task holds more than ``group_pieces`` lengths (about twice that at worst),
and each group leaves at most one loosely filled sequence or so.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.llm.common import stored, tokenizer_file
from wardflow.llm.tokens import ragged, text_ids


def token_pieces(docs: DataFrame, capacity: int = 4096, tokenizer: str | None = None) -> DataFrame:
    """Token pieces of at most ``capacity`` tokens: only longer documents are cut.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens before it), ``length`` and ``ids_crc32``
    over the piece's ids.  A document ends with an id of its own; a null or empty text is that id alone.
    Rows with equal ids stay separate rows.
    """
    path = tokenizer or tokenizer_file("word_bpe_49k.json")
    schema = T.StructType([docs.schema["doc_id"]]).add("piece", "integer").add("start", "long") \
        .add("length", "long").add("ids_crc32", "long")

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, ids, starts in text_ids(path).encode(batch.column(1)):
                tokens = np.diff(starts)
                pieces = -(-tokens // capacity)
                row = np.repeat(np.arange(len(tokens)), pieces)
                piece = ragged(np.zeros(len(tokens), np.int64), pieces)
                length = np.minimum(tokens[row] - piece * capacity, capacity)
                begin = starts[row] + piece * capacity
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(begin, begin + length)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(first + row)), pa.array(piece.astype(np.int32)), pa.array(piece * capacity),
                    pa.array(length), pa.array(crc, pa.int64()),
                ], names=schema.names)

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(step, schema)


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length.  Lengths must lie between 1 and ``capacity``."""
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=capacity + 1)
    ends = np.cumsum(left)  # unpacked pieces of length n: order[ends[n] - left[n] : ends[n]]
    open_lengths = np.flatnonzero(left).tolist()
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)

    def take(n: int) -> int:
        left[n] -= 1
        if not left[n]:
            del open_lengths[bisect_right(open_lengths, n) - 1]
        return n

    count = 0
    while open_lengths:
        members, gap = [], capacity
        while (at := bisect_right(open_lengths, gap)) > 0:
            members.append(take(open_lengths[at - 1]))
            gap -= members[-1]
        if gap and len(members) > 1 and open_lengths:
            smallest, room = members[-1], gap + members[-1]
            first = np.array(open_lengths)
            first = first[first <= room // 2]
            if len(first):
                others = np.array(open_lengths)
                second = others[np.searchsorted(others, room - first, side="right") - 1]
                total = np.where((first == second) & (left[first] < 2), 0, first + second)
                best = int(np.argmax(total))
                if total[best] > smallest:
                    pair = take(int(first[best])), take(int(second[best]))
                    members[-1:] = pair
                    if not left[smallest]:
                        insort(open_lengths, smallest)
                    left[smallest] += 1
        at = 0
        for n in members:
            ends[n] -= 1
            row = order[ends[n]]
            sequence[row], offset[row] = count, at
            at += n
        count += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = 4096, group_pieces: int = 200_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    The rows are stored once, since both their number and the packing need them.  An empty table gives
    an empty result.  Other columns pass through; equal rows are packed as separate pieces.
    """
    rows = stored(pieces.drop("sequence_id", "offset"), "pieces")
    groups = max(1, rows.count() // group_pieces)
    schema = rows.select("*").schema.add("sequence_id", "long").add("offset", "long")

    def step(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_two_fit(group["length"].to_numpy(np.int64), capacity)
        return group.drop(columns="_group").assign(sequence_id=(key[0] << 32) + sequence, offset=offset)

    dealt = rows.withColumn("_group", F.floor(F.rand(7) * groups).cast("long"))
    return dealt.groupBy("_group").applyInPandas(step, schema)
