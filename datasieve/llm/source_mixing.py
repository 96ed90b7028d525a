"""Mixing sources of documents to target weights by systematic sampling.

Every source gets a target number of words. Its documents, ordered by size, are
expected ``target / size of the source`` times each; one random offset is added
to the running sum of these expectations, and a document is taken once for each
whole number the sum crosses. Neighbouring documents are of like size, so the
words taken stay close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import packed, stored, with_results, words_of

#: Weights of the sources in code-point order of their names, repeating; a null source comes last.
WEIGHTS = (3, 1, 2)


def source_targets(sources: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``sources`` (source, source_size; one row each) with their ``target`` words.

    The targets share ``share`` times all words by weight. None exceeds
    ``most`` times its source's size; what a source can't take is shared again
    among the others by weight.
    """
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    order = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = stored(sources.withColumn("weight", F.get(weights, order % len(WEIGHTS))), "source-weights")
    room = F.col("source_size") * F.lit(most)
    level = 0.0  # words for each unit of weight
    while True:
        full = F.col("weight") * level >= room
        left = weighed.agg(F.sum("source_size").alias("all"), F.sum(F.when(full, room).otherwise(0.0)).alias("full"),
                           F.sum(F.when(~full, F.col("weight")).otherwise(0.0)).alias("weight")).first()
        if not left["weight"]:
            break
        higher = (left["all"] * share - left["full"]) / left["weight"]
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return weighed.select("source", "source_size", F.least(room, F.col("weight") * level).alias("target"))


def _numbered(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in order of source and size with a ``number``, and where each partition's sources start.

    No source is gathered in one task: a row's place within its source is its
    place within its partition, plus the source's rows in earlier partitions.
    """
    ordered = rows.repartitionByRange("source", "size", "tie").sortWithinPartitions("source", "size", "tie")
    numbered = stored(ordered.withColumn("number", F.monotonically_increasing_id()), "ordered-documents")
    numbered = numbered.withColumn("part", F.shiftright("number", 33))
    earlier = W.partitionBy("source").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    starts = (numbered.groupBy("source", "part").agg(F.min("number").alias("start"), F.count("*").alias("n"),
                                                     F.sum("size").alias("size"))
              .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    return numbered, stored(starts, "partition-starts")


def mix_sources(docs: DataFrame, size: Column, source: str = "source", doc_id: str = "doc_id",
                share: float = 1.5, seed: int = 17) -> DataFrame:
    """The documents with their ``size``, ``source_size``, ``target`` and ``copies`` in the mix.

    ``size`` gives a document's words (null counts as 0). Null is a source of
    its own. A document is taken at most twice. The result depends on the rows
    and ``seed`` alone; rows repeated whole are documents of their own. An
    empty table gives an empty result.
    """
    rows = packed(docs, source=F.col(source), size=F.coalesce(size, F.lit(0)).cast("long"),
                  tie=F.xxhash64(F.lit(seed), F.col(doc_id)))
    numbered, starts = _numbered(rows)
    sources = starts.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, share)
    offsets = stored(
        starts.select(F.col("source").alias("of_source"), F.col("part").alias("of_part"), "start", "before")
        .join(targets, F.col("of_source").eqNullSafe(F.col("source"))).drop("source"), "offsets")
    taken = numbered.join(offsets, F.col("source").eqNullSafe(F.col("of_source"))
                          & (F.col("part") == F.col("of_part")))
    rank = F.col("number") - F.col("start") + F.col("before")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    copies = F.floor(expected * (rank + 1) + offset) - F.floor(expected * rank + offset)
    return with_results(taken, "row", size=F.col("size"), source_size=F.col("source_size"),
                        target=F.col("target"), copies=copies.cast("int"))


def emit_copies(mixed: DataFrame) -> DataFrame:
    """Each document as often as the mix takes it."""
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copy")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents`` with its source's target and the words the mix takes from it."""
    docs = read_table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", "source", F.size(words_of(F.col("text"))).alias("size"))
    return mix_sources(sized, F.col("size")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
