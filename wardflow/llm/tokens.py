"""Token ids of whole texts, a batch at a time.

The word-level vocabulary lower-cases a text, drops white space and encodes runs of letters, single digits and
runs of marks on their own.  So each batch is cut into such runs with numpy, its different runs are encoded once,
and their ids are laid out in the order of the text.  Nothing is remembered between batches.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Id set after each document.
END_ID = 1

#: Bytes of text encoded at once, unless one text alone is longer.
SLICE_BYTES = 8 << 20

#: Runs handed to the tokenizer at once.
SLICE_RUNS = 20_000

#: Kinds of bytes.  Words with a byte of another kind than the first four go to the tokenizer whole.
SPACE, LETTER, DIGIT, MARK, OTHER = range(5)
KINDS = np.full(256, OTHER, np.uint8)
KINDS[33:127] = MARK
KINDS[[ord(c) for c in " \t\n\r\v\f"]] = SPACE
KINDS[[*range(65, 91), *range(97, 123)]] = LETTER
KINDS[48:58] = DIGIT
KINDS[ord("'")] = OTHER  # may begin a short form such as 's

#: First byte of the letters from À to ÿ in UTF-8, and second bytes there that are no letters: × and ÷.
LATIN, NO_LETTERS = 0xC3, (0x97, 0xB7)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + length - 1`` of every pair, one pair after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def split_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes of texts, the kind of each byte, and where a run that is encoded on its own begins."""
    kinds = KINDS[data]
    first = np.flatnonzero(data[:-1] == LATIN)
    first = first[(data[first + 1] >= 0x80) & ~np.isin(data[first + 1], NO_LETTERS)]
    kinds[first] = kinds[first + 1] = LETTER
    data = np.where((data >= 65) & (data <= 90), data | 32, data)
    capitals = first[data[first + 1] < 0x9F] + 1
    data[capitals] |= 32
    after_space = np.ones(len(data), bool)
    after_space[1:] = kinds[:-1] == SPACE
    begins = after_space.copy()
    begins[1:] |= (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)
    if (kinds == OTHER).any():
        word = np.cumsum(after_space) - 1
        whole = np.zeros(word[-1] + 1, bool)
        whole[word[kinds == OTHER]] = True
        whole = whole[word]
        begins &= after_space | ~whole
        kinds = np.where(whole & (kinds != SPACE), OTHER, kinds)
    return data, kinds, begins


class TextIds:
    """Ids of texts under the vocabulary file at ``path``."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already gives every core a task
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        vocabulary = self.tokenizer.get_vocab()
        self.ends_run = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_run[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each slice of the texts: its first text, its ids, and where each text's ids begin and the last ends.

        Every text ends with :data:`END_ID`; null is an empty text.
        """
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        if not len(texts):
            return
        borders = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data, first = texts.buffers()[2], 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(borders, borders[first] + SLICE_BYTES, side="right")) - 1)
            part = np.frombuffer(data, np.uint8)[borders[first]:borders[last]] if data else np.empty(0, np.uint8)
            yield first, *self._slice(part, borders[first:last + 1] - borders[first])
            first = last

    def _slice(self, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # A line break after each text, so that no run reaches into the next text.
        data = np.insert(data, borders[1:], 10)
        borders = borders + np.arange(len(borders))
        data, kinds, begins = split_runs(data)
        kept = kinds != SPACE
        before = np.concatenate([[0], np.cumsum(kept)])
        data, kinds, starts = data[kept], kinds[kept], np.flatnonzero(begins[kept])
        ends = np.searchsorted(starts, before[borders[1:]])
        runs = pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]).dictionary_encode()
        codes = runs.indices.to_numpy()
        whole = np.zeros(len(runs.dictionary), bool)
        whole[codes] = kinds[starts] == OTHER
        ids, lengths = self._encode_runs(runs.dictionary, whole)
        order = np.insert(codes, ends, len(lengths) - 1)
        counts = lengths[order]
        text_starts = np.concatenate([[0], np.cumsum(counts)[ends + np.arange(len(ends))]])
        return ids[ragged((np.cumsum(lengths) - lengths)[order], counts)], text_starts

    def _encode_runs(self, runs: pa.Array, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the runs and their numbers of ids, with the end of a document as one more run.

        Runs of one kind are encoded as one text, since each ends with a token that ends a run.
        """
        found = []
        lengths = np.ones(len(runs) + 1, np.int64)
        order = np.argsort(whole, kind="stable")
        plain = len(runs) - int(whole.sum())
        for at in range(0, plain, SLICE_RUNS):
            part = order[at:min(at + SLICE_RUNS, plain)]
            text = b" ".join(runs.take(pa.array(part)).to_pylist()).decode()
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            lengths[part] = np.diff(np.flatnonzero(self.ends_run[ids]), prepend=-1)
            found.append(ids)
        for at in range(plain, len(runs), SLICE_RUNS):
            part = order[at:at + SLICE_RUNS]
            words = [w.decode("utf-8", "replace") for w in runs.take(pa.array(part)).to_pylist()]
            coded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            lengths[part] = list(map(len, coded))
            found.append(np.fromiter(chain.from_iterable(coded), "<u4"))
        ids = np.concatenate([*found, np.array([END_ID], "<u4")])
        order = np.append(order, len(runs))
        starts = np.empty(len(order), np.int64)
        starts[order] = np.cumsum(lengths[order]) - lengths[order]
        return ids[ragged(starts, lengths)], lengths


_READY: dict[str, TextIds] = {}


def text_ids(path: str) -> TextIds:
    """The encoder of this Python process for a vocabulary file."""
    if path not in _READY:
        _READY[path] = TextIds(path)
    return _READY[path]
