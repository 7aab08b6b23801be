"""Counts over one whole text that the quality rules and the quality classifier share."""

from __future__ import annotations

import numpy as np

from wardflow.llm.common import HASHES, window_hashes

BLANKS = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
STOPS = b".,;:!?"


def count_of(data: bytes, chars: bytes) -> int:
    return len(data) - len(data.translate(None, chars))


def repeated_lines(data: bytes) -> int:
    """Lines that hold a word and equal an earlier line."""
    if b"\n" not in data:
        return 0
    lines = [line for line in data.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a run of ``width`` words found twice or more in the text, the first one included."""
    windows = window_hashes(HASHES.of(words), width)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    twice = np.unique(twice)
    found = twice[np.minimum(np.searchsorted(twice, windows), len(twice) - 1)] == windows
    covered = np.zeros(len(words), bool)
    for i in range(width):
        covered[i:i + len(windows)] |= found
    return int(covered.sum())


def base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and repeated words of a text (null: none)."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    return (len(words), len(text) - count_of(data, BLANKS), count_of(data, SYMBOLS),
            repeated_lines(data), repeated_words(words))
