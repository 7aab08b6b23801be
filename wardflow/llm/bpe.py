"""Byte-level BPE as a finite-state transducer, and streaming decoding.

**Encoding.**  A text is split by the vocabulary's pattern and each match is encoded on its own.
The encoding of a prefix ends in exactly one token, and two tokens can stand side by side only when
no parts of them would have merged across the border.  So a left-to-right reader needs to remember
only the tokens still being spelled and the token before each.  :class:`MergeTransducer` makes each
set of tokens being spelled one state the first time it is met (lazy determinisation): a byte leads
to the next state and to the one token that ends there.  Tokens are emitted once all open readings
agree on them.  Look-ahead is bounded, because a reading dies as soon as no token continues it, and
there are at most as many states as beginnings of tokens.

**Decoding.**  :class:`StreamDecoder` takes token ids in any portions, and an incremental UTF-8
state machine holds back the bytes of an unfinished character until the next portion.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from wardflow.llm.common import frames, tokenizer_file

#: How texts are split before merging, as published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 token and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeTransducer:
    """Bytes of one match to token ids, by states built on first use."""

    def __init__(self, ranks: dict[bytes, int], settle_every: int = 4096, max_pairs: int = 300_000) -> None:
        self.ranks, self.settle_every, self.max_pairs = ranks, settle_every, max_pairs
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self.prefixes = {token[:i] for token in ranks for i in range(1, len(token) + 1)}
        self.edges: dict[int, tuple[list, list] | None] = {}
        self.apart: dict[tuple[int, int], bool] = {}
        # A state is the longest end of the input that some token starts with; it stands for every
        # reading still open, since those spell its own endings.
        self.spelled = [b""]
        self.numbers = {b"": 0}
        self.steps: dict[int, tuple[int, tuple]] = {}

    def halves(self, token: int) -> list[bytes]:
        """The parts of a token just before its last merge: lowest rank merges first, leftmost first."""
        data = self.tokens[token]
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 2:
            pairs = [self.ranks.get(x + y, len(self.ranks) + 1) for x, y in zip(parts, parts[1:])]
            rank = min(pairs)
            if rank > len(self.ranks):
                break
            at = pairs.index(rank)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge_parts(self, token: int) -> tuple[list, list] | None:
        """Parts that stand at the left and right edge of a token while it forms, each with the rank that
        ends it; None for a token that merging never reaches."""
        if token not in self.edges:
            whole, parts = (self.tokens[token], len(self.ranks) + 1), self.halves(token)
            if len(parts) == 1:
                self.edges[token] = [whole], [whole]
            elif len(parts) > 2 or None in (sides := [self.edge_parts(self.ranks[p]) for p in parts]):
                self.edges[token] = None
            else:
                ended = lambda side: [(part, min(until, token)) for part, until in side]
                self.edges[token] = [whole, *ended(sides[0][0])], [whole, *ended(sides[1][1])]
        return self.edges[token]

    def may_follow(self, before: int, token: int) -> bool:
        """Whether two tokens stay apart: no part at the edge of one merges with the other's while both last."""
        right = self.edge_parts(token)
        if before < 0 or right is None:
            return right is not None
        rank = self.ranks.get
        for x, x_until in self.edge_parts(before)[1]:
            for y, y_until in right[0]:
                merged = rank(x + y)
                if merged is not None and merged < x_until and merged <= y_until:
                    return False
        return True

    def _step(self, state: int, byte: int) -> tuple[int, tuple]:
        """Next state, and the tokens that can end at this byte with their lengths, longest first."""
        spelled = self.spelled[state] + bytes((byte,))
        while spelled not in self.prefixes:
            spelled = spelled[1:]
        if spelled not in self.numbers:
            self.numbers[spelled] = len(self.spelled)
            self.spelled.append(spelled)
        ending = [spelled[i:] for i in range(len(spelled)) if spelled[i:] in self.ranks]
        return self.numbers[spelled], tuple((self.ranks[e], len(e)) for e in ending)

    def _path(self, last: list[int], end: int) -> list[int]:
        """Where the tokens of the first ``end`` bytes end, from the last to the first."""
        ends = []
        while end > 0:
            ends.append(end)
            end -= self.lengths[last[end]]
        return ends

    def encode(self, data: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        steps, apart = self.steps, self.apart
        state, last, out = 0, [-1], []  # last[i]: the token that the encoding of i bytes ends in
        for byte in data:
            step = steps.get(state << 8 | byte)
            if step is None:
                step = steps[state << 8 | byte] = self._step(state, byte)
            state, ending = step
            n = len(last)
            for token, length in ending:
                if length <= n:
                    pair = (last[n - length], token)
                    fits = apart.get(pair)
                    if fits is None:
                        fits = self.may_follow(*pair)
                        if len(apart) < self.max_pairs:
                            apart[pair] = fits
                    if fits:
                        last.append(token)
                        break
            if n >= self.settle_every:
                spelled = self.spelled[state]
                starts = [n - i for i in range(len(spelled) + 1) if spelled[len(spelled) - i:] in self.prefixes or not i]
                settled = max(set.intersection(*(set(self._path(last, start)) for start in starts)), default=0)
                out += [last[end] for end in reversed(self._path(last, settled))]
                last = last[settled:]
        return out + [last[end] for end in reversed(self._path(last, len(last) - 1))]


class StreamDecoder:
    """Token ids in portions to text in portions; unfinished characters wait for the next portion."""

    def __init__(self, tokens: dict[int, bytes]) -> None:
        self.tokens = tokens
        self.machine = codecs.getincrementaldecoder("utf-8")("replace")

    def push(self, ids: Iterable[int], last: bool = False) -> str:
        return self.machine.decode(b"".join(map(self.tokens.__getitem__, ids)), last)


class ByteBpe(dict):
    """Encoder and decoder over one rank file.

    As a dictionary it maps a word to the ids of a space and that word, and remembers the first
    ``max_words`` words, which are mostly the frequent ones.
    The split pattern never joins the two sides of a single space, so a text whose words are all
    set apart by single spaces is the sum of its words; any other text is split as a whole.
    """

    def __init__(self, path: str, max_words: int = 500_000) -> None:
        super().__init__()
        self.transducer = MergeTransducer(read_ranks(path))
        self.names = {rank: str(rank) for rank in self.transducer.tokens}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.max_words = max_words

    def __missing__(self, word: str) -> tuple[int, ...] | None:
        lone = word != "" and not (word[0].isspace() or word[-1].isspace())
        ids = tuple(self.pieces(" " + word)) if lone else None
        if len(word) <= 64 and len(self) < self.max_words:
            self[word] = ids
        return ids

    def pieces(self, text: str) -> list[int]:
        encode = self.transducer.encode
        return [i for match in self.split(text) for i in encode(match.encode("utf-8", "replace"))]

    def encode(self, text: str | None) -> list[int]:
        first, *words = (text or "").split(" ")
        found = list(map(self.__getitem__, words))
        if None in found or first[-1:].isspace() or not first:
            return self.pieces(text or "")
        return self.pieces(first) + list(chain.from_iterable(found))

    def decode(self, ids: list[int], portion: int = 65_536) -> Iterator[str]:
        decoder = StreamDecoder(self.transducer.tokens)
        for i in range(0, len(ids), portion):
            yield decoder.push(ids[i:i + portion])
        yield decoder.push((), last=True)


_ENCODERS: dict[str, ByteBpe] = {}


def _encoder(path: str) -> ByteBpe:
    if path not in _ENCODERS:
        _ENCODERS[path] = ByteBpe(path)
    return _ENCODERS[path]


def encode_texts(docs: DataFrame, ranks_file: str | None = None, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of a text column as an array of integers.

    A null text counts as empty and gives an empty array.  Texts are encoded whole, row by row, so
    repeated rows and extra columns pass through; a column already named ``ids`` is replaced.
    """
    path = ranks_file or tokenizer_file("byte_bpe_multi_50k.tiktoken")
    kept = docs.drop(ids)

    def step(batch: pd.DataFrame) -> pd.DataFrame:
        return batch.assign(**{ids: [_encoder(path).encode(t) for t in batch[text]]})

    return kept.mapInPandas(lambda batches: frames(batches, step),
                            kept.select("*").schema.add(ids, T.ArrayType(T.IntegerType())))


def decode_ids(rows: DataFrame, ranks_file: str | None = None, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that an array of token ids spells; null ids give an empty text."""
    path = ranks_file or tokenizer_file("byte_bpe_multi_50k.tiktoken")
    kept = rows.drop(text)

    def step(batch: pd.DataFrame) -> pd.DataFrame:
        return batch.assign(**{text: ["".join(_encoder(path).decode([] if x is None else list(x))) for x in batch[ids]]})

    return kept.mapInPandas(lambda batches: frames(batches, step), kept.select("*").schema.add(text, "string"))


def round_trip_digests(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Per document the number of tokens, a digest of its ids and a digest of the text decoded from them.

    ``ids_sha256`` is over the decimal ids joined by commas, ``decoded_sha256`` over the UTF-8 bytes of
    the decoded text.  Ids stay in the task that made them: only digests leave it.
    """
    path = ranks_file or tokenizer_file("byte_bpe_multi_50k.tiktoken")

    def digests(text: str | None) -> tuple[int, str, str]:
        codec = _encoder(path)
        ids = codec.encode(text)
        decoded = hashlib.sha256()
        for part in codec.decode(ids):
            decoded.update(part.encode("utf-8"))
        return len(ids), hashlib.sha256(",".join(map(codec.names.__getitem__, ids)).encode()).hexdigest(), decoded.hexdigest()

    def step(batch: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame([digests(t) for t in batch["text"]], columns=["n_tokens", "ids_sha256", "decoded_sha256"])
        return found.assign(doc_id=batch["doc_id"].to_numpy())[["doc_id", *found.columns]]

    return docs.select("doc_id", "text").mapInPandas(
        lambda batches: frames(batches, step),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
