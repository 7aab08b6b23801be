"""Helpers shared by the text operators: scratch tables, workers' token files, word splitting."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from wardflow.config import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so later steps survive lost executors."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_words(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8: runs of anything but space, tab, line and page breaks."""
    return (text or "").encode("utf-8", "replace").split()


class WordHashes(dict):
    """64-bit hashes of words; remembers the first ``limit`` words, which are mostly the frequent ones."""

    def __init__(self, limit: int = 300_000) -> None:
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < self.limit:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


HASHES = WordHashes()


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers, so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words; none when there are fewer words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = mixed(out * np.uint64(3) + words[i:i + n])
    return out


def frames(batches: Iterator, step) -> Iterator:
    """Apply ``step`` to each pandas batch that has rows."""
    for batch in batches:
        if len(batch):
            yield step(batch)
