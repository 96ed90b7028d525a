"""Byte-level BPE: encoding texts to token ids and decoding them.

A text is split by the vocabulary's pattern and each piece is merged on its
own. A segment tree over the piece's byte positions holds the leftmost pair of
lowest rank at its root; a merge changes the pairs of its live neighbours only,
each in logarithmic time, so even a piece of millions of bytes is encoded.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache
from itertools import chain
from sys import getsizeof

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..sources.tables import read_table
from .common import packed, with_results

#: How the vocabulary splits a text before merging; \\p{White_Space} is what \\s means there.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: White space and the word behind it: pieces never reach across these runs' starts.
RUNS = regex.compile(r"\p{White_Space}*\P{White_Space}+|\p{White_Space}+")
UNEVEN_SPACE = regex.compile(r"\p{White_Space} ")
#: Bytes that a worker spends on remembering words and their ids before it starts afresh.
REMEMBERED = 100_000_000
#: Longer pieces are merged on their own, shorter ones many at a time.
SHORT = 64
NO_PAIR = 1 << 62


class ByteBpe:
    """Encoder and decoder of one vocabulary, given as the content of a rank file."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.bytes = [self.ranks[bytes([b])] for b in range(256)]
        #: The rank of two tokens joined, by the first one's id in the upper and the second one's in the lower 32 bits.
        self.joined = {self.ranks[t[:i]] << 32 | self.ranks[t[i:]]: rank for t, rank in self.ranks.items()
                       for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks}
        pairs = sorted(self.joined.items())
        self.pair_keys, self.pair_ranks = (np.array(x, np.int64) for x in zip(*pairs, strict=True))
        self.runs: dict[str, bytes] = {}
        self.remembered = 0

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece."""
        if (whole := self.ranks.get(piece)) is not None:
            return [whole]
        ids, joined = [self.bytes[b] for b in piece], self.joined
        n = len(ids)
        size = 1 << (n - 1).bit_length()
        # A leaf holds its pair's rank above its position, so the least leaf is the leftmost of lowest rank.
        tree = [NO_PAIR] * (2 * size)
        for i in range(n - 1):
            if (rank := joined.get(ids[i] << 32 | ids[i + 1])) is not None:
                tree[size + i] = rank << 32 | i
        for k in range(size - 1, 0, -1):
            a, b = tree[2 * k], tree[2 * k + 1]
            tree[k] = a if a < b else b
        after, before = list(range(1, n + 1)), list(range(-1, n))
        while (least := tree[1]) < NO_PAIR:
            i = least & 0xFFFFFFFF
            gone, left = after[i], before[i]
            right = after[gone]
            ids[i], ids[gone] = least >> 32, None
            after[i], before[right] = right, i
            for at, a, b in ((gone, gone, gone), (i, i, right), (left, left, i)):
                if at < 0:
                    continue
                rank = joined.get(ids[a] << 32 | ids[b]) if a != gone and b < n else None
                k, value = size + at, NO_PAIR if rank is None else rank << 32 | at
                tree[k] = value
                while k > 1:
                    other = tree[k ^ 1]
                    k >>= 1
                    lower = value if value < other else other
                    if tree[k] == lower:
                        break
                    tree[k] = value = lower
        return [x for x in ids if x is not None]

    def _leaves(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Leaves for pairs of ids at these places; a negative id makes no pair."""
        keys = left << 32 | right
        found = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        known = (self.pair_keys[found] == keys) & (left >= 0) & (right >= 0)
        return np.where(known, self.pair_ranks[found] << 32 | at, NO_PAIR)

    def merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """The packed ids of many pieces of at most ``SHORT`` bytes: a tree for each, merged side by side."""
        lengths = np.array([len(p) for p in pieces])
        n, size = len(pieces), 1 << int(lengths.max()).bit_length()
        read = np.frombuffer(b"".join(p.ljust(size, b"\0") for p in pieces), np.uint8).reshape(n, size)
        places = np.arange(size)
        # One more place at each end stands for what lies outside the piece.
        ids = np.full((n, size + 2), -1, np.int64)
        ids[:, 1:-1] = np.where(places < lengths[:, None], np.array(self.bytes)[read], -1)
        after = np.tile(np.arange(1, size + 3), (n, 1))
        before = np.tile(np.arange(-1, size + 1), (n, 1))
        tree = np.full((n, 2 * size), NO_PAIR)
        tree[:, size:] = self._leaves(ids[:, 1:-1], ids[:, 2:], places)
        for k in range(size - 1, 0, -1):
            tree[:, k] = np.minimum(tree[:, 2 * k], tree[:, 2 * k + 1])
        while len(live := np.flatnonzero(tree[:, 1] < NO_PAIR)):
            least = tree[live, 1]
            i = (least & 0xFFFFFFFF) + 1
            gone, left = after[live, i], before[live, i]
            right = after[live, gone]
            ids[live, i], ids[live, gone] = least >> 32, -1
            after[live, i], before[live, right] = right, i
            merged, inner = ids[live, i], left > 0
            changes = ((live, gone, np.full(len(live), NO_PAIR)),
                       (live, i, self._leaves(merged, ids[live, right], i - 1)),
                       (live[inner], left[inner], self._leaves(ids[live, left], merged, left - 1)[inner]))
            for rows, at, leaf in changes:
                k = size + at - 1
                tree[rows, k] = leaf
                for _ in range(size.bit_length() - 1):
                    k = k >> 1
                    tree[rows, k] = np.minimum(tree[rows, 2 * k], tree[rows, 2 * k + 1])
        kept = ids >= 0
        packed, ends = ids[kept].astype("<u4").tobytes(), 4 * kept.sum(axis=1).cumsum()
        return [packed[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    def learn(self, runs: set[str]) -> None:
        """Encodes runs of white space and words and remembers their ids."""
        pieces = {run: [p.encode() for p in SPLIT.findall(run)] for run in runs}
        found = {}
        by_length: dict[int, list[bytes]] = {}
        for piece in set(chain.from_iterable(pieces.values())):
            if piece in self.ranks or len(piece) > SHORT:
                found[piece] = np.array(self.merge(piece), "<u4").tobytes()
            else:
                by_length.setdefault(len(piece).bit_length(), []).append(piece)
        for alike in by_length.values():
            for start in range(0, len(alike), 8192):
                part = alike[start:start + 8192]
                found.update(zip(part, self.merge_short(part), strict=True))
        for run, parts in pieces.items():
            ids = self.runs[run] = b"".join(map(found.__getitem__, parts))
            self.remembered += 100 + getsizeof(run) + getsizeof(ids)

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """The ids of texts as little-endian unsigned 32-bit integers; none for null."""
        out = []
        for start in range(0, len(texts), 256):
            part = [_runs(t) for t in texts[start:start + 256]]
            every = set().union(*part)
            if self.remembered > REMEMBERED:
                self.runs.clear()
                self.remembered = 0
            self.learn(every.difference(self.runs))
            out += [b"".join(map(self.runs.__getitem__, runs)) for runs in part]
        return out

    def decode(self, ids: bytes | None) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.tokens.__getitem__, memoryview(ids or b"").cast("I")))


def _runs(text: str | None) -> list[str]:
    """The text's runs of white space and the word behind; most have one space and need no pattern."""
    if not text:
        return []
    if UNEVEN_SPACE.search(text):
        return RUNS.findall(text)
    first, *rest = text.split(" ")
    return [first, *map(" ".__add__, rest)]


@cache
def _vocabulary(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


def _shared_ranks(spark: SparkSession, rank_path: str):
    with open(rank_path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def decoder(spark: SparkSession, rank_path: str):
    """A function of a column of ids giving the bytes they stand for, for a rank file the driver can read."""
    shared = _shared_ranks(spark, rank_path)

    @pandas_udf("binary")
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = _vocabulary(shared.value)
        for batch in ids:
            yield pd.Series([bpe.decode(x) for x in batch], dtype=object)

    return decode


def tokenize(docs: DataFrame, rank_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (4 bytes each, little-endian), ``n_tokens`` and the ``decoded`` bytes.

    A null text counts as empty and has no ids. Texts are never cut; repeated
    rows come out alike. Result columns replace columns of their name.
    """
    shared = _shared_ranks(docs.sparkSession, rank_path)

    @pandas_udf("ids binary, decoded binary")
    def there_and_back(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = _vocabulary(shared.value)
        for batch in texts:
            ids = bpe.encode_all(batch.tolist())
            yield pd.DataFrame({"ids": ids, "decoded": [bpe.decode(x) for x in ids]}, dtype=object)

    found = packed(docs, t=there_and_back(text))
    return with_results(found, "row", ids=F.col("t.ids"), n_tokens=(F.length("t.ids") / 4).cast("long"),
                        decoded=F.col("t.decoded"))


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens and digests of the ids and the decoded text of every document of ``documents``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return tokenize(docs, os.path.join(folder, "byte_bpe_multi_50k.tiktoken")).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
