"""After a run: does every kept value stand in the published datasets?"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..contracts import Contract, contract_for
from ..operators.cleaning import clean
from ..sources.sinks import read_published
from .ingest import TableReport


def _values(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """How many values each column has, nulls left out: one aggregate, one row per column."""
    counts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.count(c).alias(name)) for c in columns])
    return df.agg(counts.alias("counts")).select(F.inline("counts"))


def publish_audit(spark: SparkSession, reports: Sequence[TableReport], raw: Callable[[Contract], DataFrame]) -> DataFrame:
    """Kept, published and nulled values of every extract column of the tables a run has written.

    ``raw`` gives a table's raw rows. A value is nulled if its type or partition column can't hold
    it; a run with a quarantine keeps the raw rows of such values there.
    """
    tables = [spark.createDataFrame([], "table_name string, column_name string, kept_values bigint, published_values bigint")]
    for report in (r for r in reports if r.status == "success"):
        contract = contract_for(report.table_name)
        kept = _values(clean(raw(contract), contract), contract.columns, "kept_values")
        published = _values(read_published(spark, report.output_path, contract), contract.columns, "published_values")
        tables.append(kept.join(published, "column_name").select(
            F.lit(report.table_name).alias("table_name"), "column_name", "kept_values", "published_values"))
    return reduce(DataFrame.union, tables).withColumn("nulled", F.col("kept_values") - F.col("published_values"))
