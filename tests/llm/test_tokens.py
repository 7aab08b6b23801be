"""Byte-level BPE against the published library, and packing."""

import os
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardflow.llm import bpe, cutting, packing, tokens

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
CODEC = bpe.ByteBpe(RANKS)
LIBRARY = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(RANKS), special_tokens={})
ODD = ["", " ", "  a", "a  b \n c", "\x1c a\x85b", "It's 12 o'clock", "漢字 かな", "🙂🙂", "x" * 9000, "=" * 9000, "　a  b"]


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=60))
def test_encodes_like_the_library(text):
    assert CODEC.encode(text) == LIBRARY.encode_ordinary(text)


def test_odd_texts_and_early_emission():
    CODEC.transducer.settle_every = 100
    for text in ODD:
        ids = CODEC.encode(text)
        assert ids == LIBRARY.encode_ordinary(text)
        assert "".join(CODEC.decode(ids, portion=1)) == text


def test_decoder_holds_back_unfinished_characters():
    tokens = {i: bytes([i]) for i in range(256)}
    decoder = bpe.StreamDecoder(tokens)
    assert [decoder.push([b]) for b in "é🙂".encode()] == ["", "é", "", "", "", "🙂"]


def test_round_trip_of_rows(spark):
    rows = spark.createDataFrame([(1, "one two", "x"), (1, "one two", "x"), (2, None, None)], "doc_id long, text string, token_ids string")
    encoded = bpe.encode_texts(rows)
    assert [r.decoded for r in bpe.decode_ids(encoded).orderBy("doc_id").collect()] == ["one two", "one two", ""]
    assert bpe.round_trip_digests(rows).count() == 3 and bpe.round_trip_digests(rows.limit(0)).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=80))
def test_sequences_are_gapless_and_few(lengths):
    lengths = np.array(lengths, np.int64)
    sequence, offset = packing.best_two_fit(lengths, 64)
    for number in set(sequence.tolist()):
        own = sorted((o, n) for o, n, s in zip(offset, lengths, sequence) if s == number)
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 64
    assert len(set(sequence.tolist())) <= 2 * lengths.sum() / 64 + 1


def test_two_pieces_replace_the_shortest():
    sequence, _ = packing.best_two_fit(np.array([50, 30, 25, 24]), 100)
    assert len(set(sequence[[0, 2, 3]])) == 1


def test_pieces_hold_the_tokenizers_ids(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    texts = {1: "Some words, and more.", 2: None, 3: "", 4: "ΑΣ \x1c <|endoftext|> é!", 5: "long text " * 40}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    packed = packing.pack_pieces(packing.token_pieces(rows, 32), 32).collect()
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, tokens.END_ID], "<u4")
        own = sorted((r for r in packed if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [(r.start, r.length, r.ids_crc32) for r in own] == [
            (i, len(ids[i:i + 32]), zlib.crc32(ids[i:i + 32].tobytes())) for i in range(0, len(ids), 32)]
    assert packing.pack_pieces(packing.token_pieces(rows.limit(0), 32), 32).count() == 0


TOKENIZER = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
TOKENIZER.encode_special_tokens = True


def library_ids(text):
    return np.array([*TOKENIZER.encode(text or "", add_special_tokens=False).ids, tokens.END_ID], "<u4")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=30), st.text(alphabet="aBÀéß×÷'s 0 9.,\n\t\x1c\x00İK\u0301", max_size=30)), max_size=6))
def test_batches_of_texts_get_the_librarys_ids(texts):
    encoder = tokens.text_ids(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = [ids[a:b].tolist() for _, ids, at in encoder.encode(pa.array(texts, pa.string())) for a, b in zip(at, at[1:])]
    assert got == [library_ids(t).tolist() for t in texts]


def test_cut_sequences_are_full_and_hold_every_id_once(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text")
    extra = spark.createDataFrame([(-1, None), (-2, ""), (-3, "one two"), (-4, "one two"), (-5, "word " * 9000), (None, "x")], docs.schema)
    docs = docs.union(extra).withColumn("ids", F.lit("not the ids")).withColumn("part", F.lit("x"))
    pieces = cutting.cut_windows(docs, 256)
    rows = pieces.collect()
    by_document = {}
    for r in sorted(rows, key=lambda r: r.start):
        by_document.setdefault(r.doc_id, []).append(r)
    for doc_id, text, *_ in docs.collect():
        own = by_document[doc_id]
        assert b"".join(r.ids for r in own) == library_ids(text).tobytes()
        assert [r.start for r in own] == [sum(p.length for p in own[:i]) for i in range(len(own))]
        assert {r.doc_tokens for r in own} == {sum(r.length for r in own)}
    whole = {r.sequence_id: r.ids for r in cutting.sequences(pieces).collect()}
    assert sorted(whole) == list(range(len(whole)))
    assert all(len(ids) == 4 * 256 for number, ids in whole.items() if number < len(whole) - 1)
    for r in rows:
        assert whole[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)] == r.ids
    assert cutting.cut_windows(docs.limit(0), 256).count() == 0
