"""Hard negatives for contrastive training: close rows of another label, by inner product.

Vectors become whole numbers, so scores are exact and rank the same everywhere.
Anchors are compared with all rows a tile at a time; a tile's products come
from Strassen's recursion, which needs only whole additions beside seven of
eight products. Each task keeps the best few of every anchor over all tiles it sees, and the
tasks' few are merged: first the positives, then, for each of them, the
negatives within its window of scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import stored

#: Anchors and rows in a tile, and the side below which matrices are multiplied directly.
ANCHORS, ROWS, LEAF = 1024, 2048, 32
#: Parts into which the comparisons of one tile of anchors are split.
PARTS = 64
#: Larger components (of the whole-number vectors) could make a score leave 64 bits.
LARGEST = 1 << 22
#: Stands for "no row" in a heap of scores.
NONE = np.iinfo(np.int64).min


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of 64-bit whole numbers by Strassen's recursion, padded with zeros to even sides."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return a @ b
    a, b = (np.pad(x, [(0, side % 2) for side in x.shape]) for x in (a, b))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    p1 = product(a11 + a22, b11 + b22)
    p2 = product(a21 + a22, b11)
    p3 = product(a11, b12 - b22)
    p4 = product(a22, b21 - b11)
    p5 = product(a11 + a12, b22)
    p6 = product(a21 - a11, b11 + b12)
    p7 = product(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` highest scores of each row and their ids, which ascend; ties go to the smaller id."""
    rows, found = np.arange(len(scores)), []
    for _ in range(min(count, len(ids))):
        at = scores.argmax(axis=1)
        found.append((scores[rows, at], ids[at]))
        scores[rows, at] = NONE
    return tuple(np.stack(x, axis=1) for x in zip(*found, strict=True))


def merged(a: tuple, b: tuple, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The best of two heaps of the same rows."""
    scores, ids = (np.concatenate(x, axis=-1) for x in zip(a, b, strict=True))
    order = np.lexsort((ids, np.where(scores == NONE, np.iinfo(np.int64).max, -scores)), axis=-1)[..., :count]
    return np.take_along_axis(scores, order, -1), np.take_along_axis(ids, order, -1)


def _tiles(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Rows (id, label, vector, bounds) packed into tiles of about ``size``, numbered for each length of vectors."""
    tiles = rows.groupBy(F.size("vector").alias("dimensions")).agg(F.ceil(F.count("*") / size).alias("tiles"))
    placed = rows.withColumn("dimensions", F.size("vector")).join(tiles, "dimensions").withColumn(
        "tile", F.pmod(F.xxhash64("id"), "tiles"))

    def pack(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("id")
        own = {c: [np.array(tile[c].tolist(), np.int64).tobytes()] for c in ("id", "label", "vector", "bounds")}
        return pd.DataFrame({"dimensions": [tile["dimensions"].iloc[0]], "tile": [tile["tile"].iloc[0]], **own})

    return stored(placed.groupBy("dimensions", "tile").applyInPandas(
        pack, "dimensions int, tile long, id binary, label binary, vector binary, bounds binary"), name)


def _pairs(anchors: DataFrame, rows: DataFrame) -> DataFrame:
    """Every tile of anchors beside every tile of rows of the same length, in ``PARTS`` parts for each tile of anchors.

    There is much to compute for few bytes, so the pairs keep to the session's number of partitions.
    """
    keys = ["dimensions", "a_tile", "part"]
    last = anchors.groupBy("dimensions").agg(F.max("tile").alias("last"))
    count_up = lambda end: F.explode(F.sequence(F.lit(0).cast("long"), end))
    sent = rows.join(last, "dimensions").select("dimensions", "id", "label", "vector", (F.col("tile") % PARTS).alias("part"),
                                                count_up(F.col("last")).alias("a_tile"))
    met = anchors.select("dimensions", *[F.col(c).alias(f"a_{c}") for c in ("tile", "id", "label", "vector", "bounds")],
                         count_up(F.lit(PARTS - 1).cast("long")).alias("part"))
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sent.repartition(partitions, *keys).join(met.hint("merge"), keys)


def _best(pairs: DataFrame, count: int, window: tuple[int, int] | None = None) -> DataFrame:
    """The best rows of every anchor: ``anchor``, ``bound``, ``id``, ``score`` and ``rank``.

    Without ``window`` those of the anchor's label, itself left out. With it, for each of the anchor's bounds, those of another
    label whose scores lie between these shares of the bound, in percent.
    """
    def heaps(r) -> tuple:
        """Scores and ids by anchor, bound and rank."""
        a_ids, a_labels, ids, labels = (np.frombuffer(x, np.int64) for x in (r.a_id, r.a_label, r.id, r.label))
        a, b = (np.frombuffer(x, np.int64).reshape(n, r.dimensions) for x, n in (
            (r.a_vector, len(a_ids)), (r.vector, len(ids))))
        scores, alike = product(a, b.T), a_labels[:, None] == labels
        if window is None:
            found = [best(np.where(alike & (a_ids[:, None] != ids), scores, NONE), ids, count)]
        else:
            found = []
            for bound in np.frombuffer(r.a_bounds, np.int64).reshape(len(a_ids), -1).T[:, :, None]:
                low, high = (np.where(bound == NONE, 0, share * np.where(bound == NONE, 0, bound)) for share in window)
                within = ~alike & (bound != NONE) & (low <= 100 * scores) & (100 * scores <= high)
                found.append(best(np.where(within, scores, NONE), ids, count))
        return tuple(np.stack(x, axis=1) for x in zip(*found, strict=True))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple, tuple] = {}
        for batch in batches:
            for r in batch.itertuples():
                key, new = (r.dimensions, r.a_tile), heaps(r)
                a_ids, *old = held.get(key, (np.frombuffer(r.a_id, np.int64),))
                held[key] = (a_ids, *(merged(old, new, count) if old else new))
        for a_ids, scores, ids in held.values():
            anchor, bound, _ = found = np.nonzero(scores != NONE)
            yield pd.DataFrame({"anchor": a_ids[anchor], "bound": bound, "id": ids[found], "score": scores[found]})

    order = Window.partitionBy("anchor", "bound").orderBy(F.desc("score"), "id")
    found = pairs.mapInPandas(compare, "anchor long, bound int, id long, score long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def whole_vector(vector: Column) -> Column:
    """256 times each component, rounded down; null if one is null, not finite, or too large for exact scores."""
    scaled = F.transform(vector, lambda x: F.floor(256 * x.cast("double")))
    able = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < LARGEST / 256))
    return F.when(able, scaled)


def hard_negatives(vectors: DataFrame, anchors: Column, vector: str = "embedding", vec_id: str = "vec_id",
                   label: Column | str = "label", positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95)) -> DataFrame:
    """Negatives for each anchor and positive: their ids, ``rank`` from 1, and both scores.

    ``anchors`` tells which rows are anchors. A row's score is its inner product
    with the anchor, of components times 256, rounded down. Higher scores come first,
    ties by smaller id. An anchor's positives are the first rows of its label
    but itself; its negatives, for each positive, the first of another label that score between
    ``window`` percent of the positive's score. Anchors without either have no rows.

    Rows take no part if their id, label or vector is null, or a component is null, not finite
    or 16,384 or more in size. Only vectors of one length are compared. Of rows that share an id, one counts.
    An empty table gives none. Other columns, whatever their names, play no part.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), (F.col(label) if isinstance(label, str) else label).cast(
        "long").alias("label"), whole_vector(F.col(vector)).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    rows = stored(rows.dropna().groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("r")).select(
        "id", "r.*", F.array().cast("array<long>").alias("bounds")), "whole-vectors")
    stated, tiles = rows.where("anchor"), _tiles(rows, ROWS, "row-tiles")
    near = stored(_best(_pairs(_tiles(stated, ANCHORS, "anchor-tiles"), tiles), positives), "positives")

    bounds = near.groupBy("anchor").agg(F.map_from_entries(F.collect_list(F.struct("rank", "score"))).alias("by_rank")).select(
        F.col("anchor").alias("id"), F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda i: F.coalesce(
            F.try_element_at("by_rank", i), F.lit(NONE))).alias("bounds"))
    bounded = _tiles(stated.drop("bounds").join(bounds, "id"), ANCHORS, "bounded-anchor-tiles")
    found = _best(_pairs(bounded, tiles), negatives, window)
    of = near.select("anchor", (F.col("rank") - 1).alias("bound"), F.col("id").alias("positive_id"),
                     F.col("score").alias("positive_score"))
    return found.join(of, ["anchor", "bound"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth row of ``embeddings``; a seventh of the rows get the next label first."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, label=label)
