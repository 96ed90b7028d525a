"""Keyed upsert: keep one current version per key.

Merging is a max over a ranking struct per key: associative, commutative and
idempotent, so merging the same rows again, in any order or batch split,
gives the same result, and a retried or replayed batch cannot double-apply.
Spark sorts rows by key for a max over structs and combines them before the
shuffle, so a key repeated in a third of all rows is reduced per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, ranking: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the greatest (ranking..., row) tuple.

    Ties on the ranking are broken by comparing whole rows column by column in
    byte order, so the choice never depends on input order.
    """
    cols = list(df.columns)
    order = F.struct(*[r.alias(f"_k{i}") for i, r in enumerate(ranking)],
                     F.struct(*[F.col(c) for c in cols]).alias("_row"))
    best = df.groupBy(key).agg(F.max(order).alias("_best"))
    return best.select(*[F.col(f"_best._row.{c}").alias(c) for c in cols])


def merge(target: DataFrame | None, updates: DataFrame, key: str,
          ranking: Sequence[Column]) -> DataFrame:
    """The target after upserting ``updates``: new keys inserted, existing keys
    replaced when the incoming row ranks higher."""
    rows = updates if target is None else target.unionByName(updates)
    return latest_per_key(rows, key, ranking)
