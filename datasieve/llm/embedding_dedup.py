"""Near-duplicate embeddings by cosine similarity, through a join in subspaces.

Unit vectors of a cosine of at least ``c`` are at most ``2 - 2c`` apart in
squared distance. After a rotation that spreads distances evenly, the vector is
split into blocks of few dimensions, each with its share of that distance: a
pair within the whole must be within its share in some block. Each block is
joined by range on its own, and what any of them finds is verified exactly.

Vectors travel in chunks of bounded size. Links are counted, and joined into
groups, where they are found, so no pairs are written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..sources.tables import read_table
from .common import stored
from .components import components

BLOCKS = 4
CHUNK = 2048


@cache
def rotation(dimensions: int) -> np.ndarray:
    """The rotation for vectors of that length, the same in every task."""
    return np.linalg.qr(np.random.default_rng(dimensions).normal(size=(dimensions, dimensions)))[0]


def block_columns(dimensions: int) -> list[np.ndarray]:
    return np.array_split(np.arange(dimensions), min(BLOCKS, dimensions))


def unit_vectors(raw: np.ndarray) -> np.ndarray:
    """Rows of single-precision vectors, scaled to length 1 in double precision."""
    wide = raw.astype(np.float64)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def placed(cosine: float):
    """A function of a vector column: its bytes, its length, and in each block the slab its first coordinate is in.

    Slabs are as wide as the block's share of the distance, so vectors within
    it lie in the same slab or in neighbours. Null for vectors that have no
    direction or a component that is null or not finite.
    """
    @pandas_udf("vector binary, dimensions int, slabs array<int>")
    def place(vectors: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in vectors:
            rows = []
            for v in batch:
                x = np.array([] if v is None else v, dtype=np.float32)
                if not (len(x) and np.isfinite(x).all() and x.any()):
                    rows.append((None, None, None))
                    continue
                turned = unit_vectors(x[None])[0] @ rotation(len(x))
                slabs = [int(np.floor(turned[c[0]] / np.sqrt((2 - 2 * cosine) * len(c) / len(x) * (1 + 1e-6))))
                         for c in block_columns(len(x))]
                rows.append((x.tobytes(), len(x), slabs))
            yield pd.DataFrame(rows, columns=["vector", "dimensions", "slabs"]).astype({"dimensions": "Int32"})

    return place


def close_pairs(a: np.ndarray, b: np.ndarray, block: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of pairs of that cosine or more for which ``block`` is the first to find them."""
    turn, columns = rotation(a.shape[1]), block_columns(a.shape[1])
    shares = [(2 - 2 * cosine) * len(c) / a.shape[1] * (1 + 1e-9) for c in columns]
    x, y = ((v @ turn[:, columns[block]]).astype(np.float32) for v in (a, b))
    near = x @ y.T
    near *= -2
    near += (x * x).sum(1)[:, None]
    near += (y * y).sum(1)[None, :]
    i, j = np.divmod(np.flatnonzero(near.ravel() <= shares[block] + 1e-5), len(b))
    keep = np.einsum("nd,nd->n", a[i], b[j]) >= cosine
    i, j = i[keep], j[keep]
    apart = ((a[i] - b[j]) @ turn) ** 2
    within = np.array([apart[:, c].sum(1) <= s for c, s in zip(columns, shares, strict=True)])
    first = within.argmax(axis=0) == block
    return i[first], j[first]


def _found(pairs: DataFrame, cosine: float) -> DataFrame:
    """For every vector with links in a pair of chunks: their number, and the smallest id it hangs together with."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [pd.DataFrame({"id": [], "links": [], "least": []}, dtype="int64")]
            for r in batch.itertuples():
                ids = [np.frombuffer(x, np.int64) for x in (r.ids, r.other_ids)]
                a, b = (unit_vectors(np.frombuffer(x, np.float32).reshape(-1, r.dimensions))
                        for x in (r.vectors, r.other_vectors))
                i, j = close_pairs(a, b, r.block, cosine)
                if r.same:
                    i, j = i[i < j], j[i < j]
                if len(i):
                    out.append(_summed(ids[0][i], ids[1][j]))
            yield pd.concat(out)

    return pairs.mapInPandas(compare, "id long, links long, least long")


def _summed(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = at[:len(a)], at[len(a):]
    least = np.arange(len(ids))
    while True:
        lower = least.copy()
        np.minimum.at(lower, i, least[j])
        np.minimum.at(lower, j, least[i])
        lower = lower[lower]
        if (lower == least).all():
            return pd.DataFrame({"id": ids, "links": np.bincount(at), "least": ids[least]})
        least = lower


def _chunks(placed_vectors: DataFrame) -> DataFrame:
    """The vectors of every slab of every block, packed into chunks."""
    slabs = placed_vectors.select("id", "vector", "dimensions", F.posexplode("slabs").alias("block", "slab"))
    key = ["dimensions", "block", "slab"]
    parts = stored(slabs.groupBy(*key).agg(F.ceil(F.count("*") / CHUNK).alias("parts")), "slabs")
    groups = slabs.join(parts, key).withColumn("part", F.pmod(F.xxhash64("id"), "parts")).groupBy(*key, "part").agg(
        F.collect_list(F.struct("id", "vector")).alias("rows"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(ids=[np.array([r["id"] for r in rows], np.int64).tobytes() for rows in batch["rows"]],
                               vectors=[b"".join(r["vector"] for r in rows) for rows in batch["rows"]]).drop(columns="rows")

    return stored(groups.mapInPandas(
        pack, "dimensions int, block int, slab int, part long, ids binary, vectors binary"), "chunks")


def embedding_duplicates(vectors: DataFrame, vector: str = "embedding", vec_id: str = "vec_id",
                         cosine: float = 0.9) -> DataFrame:
    """One row for each vector: its id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors of a cosine of at least ``cosine``, in
    double precision; ``component_id`` is the smallest id reachable over such
    links, and ``kept`` tells whether it is the vector's own. Vectors that are
    null, zero or hold a null or non-finite component, and vectors of different
    lengths, aren't linked. Ids are whole numbers; rows that share one count as
    copies of one vector.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), placed(cosine)(vector).alias("p")).select("id", "p.*")
    ready = stored(rows, "placed-vectors")
    chunks = _chunks(ready.where("vector IS NOT NULL AND id IS NOT NULL").dropDuplicates(["id"]))
    others = chunks.select("dimensions", "block", F.explode(F.array(F.col("slab"), F.col("slab") - 1)).alias("slab"),
                           F.col("slab").alias("other_slab"), F.col("part").alias("other_part"),
                           F.col("ids").alias("other_ids"), F.col("vectors").alias("other_vectors"))
    pairs = chunks.join(others, ["dimensions", "block", "slab"]).where(
        "slab < other_slab OR part <= other_part").withColumn("same", F.expr("slab = other_slab AND part = other_part"))
    found = stored(_found(pairs, cosine), "links")
    groups = components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    of_all = ready.select("id").join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
    component = F.coalesce("component", "id")
    return of_all.select(F.col("id").alias(vec_id), F.coalesce("links", F.lit(0)).alias("n_links"),
                         component.alias("component_id"), (component == F.col("id")).alias("kept"))


def duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every vector of ``embeddings``: cosine 0.9 or more."""
    return embedding_duplicates(read_table(spark, tables_dir, "embeddings"))
