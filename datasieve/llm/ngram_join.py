"""Near-duplicate texts by the Jaccard similarity of their word n-grams.

Candidates come from banded MinHash: in each of many trees a text stands under a
sequence of minimum hashes, and texts that share it are candidates. The
sequence is as long as the target recall at the similarity sought allows. Candidates are then compared exactly, in
blocks of bounded size, and counted where they are compared: no pairs are
written out, however many texts resemble each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..sources.tables import read_table
from .common import Memory, stored
from .components import components

TREES = 32
LONGEST_PREFIX = 12
#: Texts in a block; a task compares two blocks at a time.
BLOCK = 256
#: Words whose hashes a worker remembers before it starts afresh.
REMEMBERED = 1_000_000


def prefix_length(similarity: float, recall: float, trees: int = TREES) -> int:
    """The longest prefix with which texts of that similarity meet in some tree with that probability."""
    for length in range(LONGEST_PREFIX, 1, -1):
        if 1 - (1 - similarity ** length) ** trees >= recall:
            return length
    return 1


class Signer:
    """Computes a text's set of n-gram hashes and its prefix in every tree."""

    def __init__(self, n: int, prefix: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.n, self.prefix = n, prefix
        self.odd = random.integers(0, 1 << 31, (TREES * prefix, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.add = random.integers(0, 1 << 32, (TREES * prefix, 1), dtype=np.uint32)
        self.mix = random.integers(0, 1 << 63, max(n, prefix), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.hashes = Memory(xxhash.xxh3_64_intdigest, REMEMBERED)

    def shingles(self, text: str | None) -> np.ndarray:
        """The distinct hashes of the text's n-grams; a shorter text is one n-gram, an empty one has none."""
        words = (text or "").split()
        hashes = np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))
        n = min(self.n, len(words))
        if not n:
            return np.empty(0, np.uint32)
        grams = sum(hashes[i:len(words) - n + 1 + i] * self.mix[i] for i in range(n))
        return np.unique(((grams ^ (grams >> np.uint64(29))) >> np.uint64(13)).astype(np.uint32))

    def prefixes(self, shingles: np.ndarray) -> np.ndarray:
        """One hash for each tree of the first minima under which the set stands there."""
        least = np.full(len(self.odd), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(shingles), 4096):
            hashed = self.odd * shingles[None, start:start + 4096] + self.add
            np.minimum(least, hashed.min(axis=1), out=least)
        by_tree = least.reshape(TREES, self.prefix).astype(np.uint64) + np.uint64(1)
        return (by_tree * self.mix[:self.prefix]).sum(axis=1).view(np.int64)


def signer(n: int, prefix: int):
    """A function of a text column giving its n-gram set's identity ``key``, prefixes and hashes."""
    @pandas_udf("key long, prefixes array<long>, shingles binary")
    def sign(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tool = Signer(n, prefix)
        for batch in texts:
            sets = [tool.shingles(t) for t in batch]
            keys = [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets]
            yield pd.DataFrame({
                "key": pd.array(keys, "Int64"), "prefixes": [tool.prefixes(s) if len(s) else None for s in sets],
                "shingles": [s.tobytes() for s in sets]})

    return sign


def similar(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which of the sets are at least so similar, as a boolean matrix; the exact Jaccard measure."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    place = np.cumsum(shared) - 1
    of_shared = shared[column]
    owner, column = owner[of_shared], place[column[of_shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        low, high = np.searchsorted(column, (start, start + 4096))
        part = np.zeros((len(sets), min(4096, int(shared.sum()) - start)), np.float32)
        part[owner[low:high], column[low:high] - start] = 1
        common += part @ part.T
    return common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-4


def smallest_reachable(linked: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the smallest key reachable over its links."""
    least = keys.copy()
    top = np.iinfo(keys.dtype).max
    while True:
        lower = np.minimum(least, np.where(linked, least[None, :], top).min(axis=1))
        if (lower == least).all():
            return least
        least = lower


def _compared(blocks: DataFrame, similarity: float) -> DataFrame:
    """For every set of every pair of blocks: documents linked with it there, and a set it hangs together with."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(np.empty(0, np.int64),) * 3]
            for low, high, members in zip(batch["low"], batch["high"], batch["members"], strict=True):
                keys = np.array([m["key"] for m in members])
                linked = similar([np.frombuffer(m["shingles"], np.uint32) for m in members], similarity)
                np.fill_diagonal(linked, False)
                part = np.array([m["block"] for m in members])
                # A pair within one block is counted where that block meets itself.
                counted = linked & ((part[:, None] != part[None, :]) | (low == high))
                copies = np.array([m["copies"] for m in members])
                found.append((keys, counted @ copies, smallest_reachable(linked, keys)))
            yield pd.DataFrame(dict(zip(("key", "links", "least"), map(np.concatenate, zip(*found, strict=True)),
                                        strict=True)))

    return blocks.mapInPandas(compare, "key long, links long, least long")


def ngram_join(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", n: int = 5,
               similarity: float = 0.8, recall: float = 0.995) -> DataFrame:
    """One row for each document: its id, ``class_id`` and ``n_links``.

    Two documents are linked if the sets of their word n-grams have a Jaccard
    similarity of at least ``similarity``. ``n_links`` counts the other
    documents linked with one, equal texts included; ``class_id`` is the
    smallest id reachable over links. Documents shorter than ``n`` words count
    as one n-gram; null and empty texts link with nothing. Repeated rows are
    equal texts. Of the pairs just at the bound, a share of ``recall`` is found
    on average, of closer ones more; no pair below it is linked.
    """
    sign = signer(n, prefix_length(similarity, recall))
    signed = stored(docs.select(F.col(doc_id).alias("doc"), sign(text).alias("s")).select("doc", "s.*"), "signatures")
    known = signed.where("key IS NOT NULL")
    sets = stored(known.groupBy("key").agg(F.min("doc").alias("first"), F.count("*").alias("copies")), "sets")

    standing = known.select("key", F.posexplode("prefixes").alias("tree", "prefix"))
    meeting = standing.groupBy("tree", "prefix").agg(F.min("key").alias("b"), F.max("key").alias("top")).where("b < top")
    candidates = components(standing.join(meeting, ["tree", "prefix"]).select(F.col("key").alias("a"), "b"))
    linked = _links(known, sets, stored(candidates, "candidates"), similarity)

    classes = components(linked.select(F.col("key").alias("a"), F.col("least").alias("b")))
    classes = stored(sets.join(classes, F.col("key") == F.col("node"), "left").select(
        "key", "first", "copies", F.coalesce("component", "key").alias("component")), "classes")
    names = classes.groupBy("component").agg(F.min("first").alias("class_id"))
    links = linked.groupBy("key").agg(F.sum("links").alias("links"))
    found = stored(classes.join(names, "component").join(links, "key", "left").select(
        "key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "found")
    return signed.select("doc", "key").join(found, "key", "left").select(
        F.col("doc").alias(doc_id), F.when(F.col("key").isNull(), F.col("doc")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def _links(known: DataFrame, sets: DataFrame, candidates: DataFrame, similarity: float) -> DataFrame:
    """Exact comparison of the sets of each candidate group, two blocks of sets at a time."""
    groups = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = (candidates.withColumnRenamed("node", "key").join(groups, "component").join(sets, "key")
               .withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int")))
    whole = members.join(known.select("key", F.col("doc").alias("first"), "shingles"), ["key", "first"])
    met = whole.dropDuplicates(["key", "first"]).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = met.groupBy("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return stored(_compared(pairs.agg(F.collect_list(F.struct("key", "block", "copies", "shingles")).alias("members"))
                            .select("low", "high", "members"), similarity), "links-of-sets")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of links of every document of ``documents``: five-word n-grams, similarity 0.8 or more."""
    return ngram_join(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
