"""Column profiles, duplicate keys, sketches, schema inference and top values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import datetime_sql, quote, sql_string
from .verdicts import value_counts_of

PAD_PATTERN = r"\A\s|\s\z"
INTEGER_PATTERN = r"\A-?[0-9]+\z"
DOUBLE_PATTERN = r"\A(?:[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)|NaN)\z"


def column_profile(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Nulls, empty and padded values, distinct values and lengths per column.

    Values are first counted per (column, value) with map-side combine; the
    profile then aggregates those counts, so a frequent value is handled once
    per task and distinct counts need no separate expansion per column.
    """
    return column_profile_of([(df, table_name, list(columns or df.columns))])


def column_profile_of(items) -> DataFrame:
    """Column profiles of several (df, table_name, columns) at once, sharing two shuffles."""
    counted = value_counts_of(items)
    v, n = F.col("value"), F.col("rows")
    return counted.groupBy("table_name", "column_name").agg(
        F.sum(n).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(v.isNull(), n)), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(v == "", n)), F.lit(0)).cast("bigint").alias("empty"),
        F.coalesce(F.sum(F.when((v != "") & v.rlike(PAD_PATTERN), n)), F.lit(0))
        .cast("bigint").alias("padded"),
        F.count(v).alias("distinct_values"),
        F.min(F.char_length(v)).cast("int").alias("min_length"),
        F.max(F.char_length(v)).cast("int").alias("max_length"),
    )


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Keys held by more than one row, with the number of distinct full rows.

    Keys are counted first, shuffling the key column only. Full rows are then
    compared only for the repeated keys: the rows are semi-joined to those
    keys (broadcast when the set measures small) and their distinct count is
    planned as (key, row) then key, so a key held by a third of all rows
    spreads over tasks by its distinct rows.
    """
    keyed = df.where(F.col(key).isNotNull())
    repeated = (keyed.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
                .where(F.col("occurrences") > 1))
    rows = keyed.join(repeated.select(key), key, "left_semi")
    row = F.struct(*[F.col(c) for c in df.columns])
    versions = rows.groupBy(key).agg(F.count_distinct(row).alias("versions"))
    return (repeated.join(versions, key)
            .select(F.lit(table_name).alias("table_name"), F.col(key).alias("key_value"),
                    "occurrences", "versions"))


def approx_distinct(df: DataFrame, table_name: str, columns: Sequence[str],
                    rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null values, one pass per table."""
    est = df.selectExpr(*[f"approx_count_distinct({quote(c)}, {rsd}) AS _d{i}"
                          for i, c in enumerate(columns)])
    rows = ", ".join(f"named_struct('column_name', {sql_string(c)}, "
                     f"'approx_distinct', CAST(_d{i} AS DOUBLE))" for i, c in enumerate(columns))
    return est.selectExpr(f"{sql_string(table_name)} AS table_name", f"inline(array({rows}))")


def approx_quantiles(df: DataFrame, table_name: str, column: str, values,
                     qs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of a parsed value; rank error at most 1/accuracy."""
    est = df.where(values.isNotNull()).agg(
        F.percentile_approx(values, list(qs), accuracy).alias("_v"))
    rows = F.array(*[F.struct(F.lit(float(q)).alias("q"), F.col("_v")[i].alias("value"))
                     for i, q in enumerate(qs)])
    return est.select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                      F.inline(rows)).where(F.col("value").isNotNull())


def infer_schema(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The narrowest type all non-null values of each text column fit.

    Candidates from narrow to wide: bigint (whole numbers in range), double
    (decimal numbers, NaN and Infinity), timestamp (yyyy-MM-dd HH:mm:ss), else
    string. A column with no non-null value stays string.
    """
    columns = list(columns or df.columns)
    aggs, rows = [], []
    for i, c in enumerate(columns):
        ref = f"CAST({quote(c)} AS STRING)"
        aggs += [
            f"count({ref}) AS n{i}",
            f"count(try_cast(nullif(regexp_extract({ref}, {sql_string(INTEGER_PATTERN)}, 0), '') AS BIGINT)) AS l{i}",
            f"count_if({ref} RLIKE {sql_string(DOUBLE_PATTERN)}) AS d{i}",
            f"count_if({datetime_sql(ref)}) AS t{i}",
        ]
        kind = (f"CASE WHEN n{i} = 0 THEN 'string' WHEN l{i} = n{i} THEN 'bigint' WHEN d{i} = n{i} THEN 'double' "
                f"WHEN t{i} = n{i} THEN 'timestamp' ELSE 'string' END")
        rows.append(f"named_struct('column_name', {sql_string(c)}, 'non_null', n{i}, 'inferred_type', {kind})")
    return df.selectExpr(*aggs).selectExpr(f"{sql_string(table_name)} AS table_name",
                                           f"inline(array({', '.join(rows)}))")


def top_values(counted: DataFrame, group: Sequence[str], k: int = 5, buckets: int = 64) -> DataFrame:
    """The k most frequent values per group (rows desc, then value asc).

    Two-level top-k: values are first ranked within hash buckets of the value,
    keeping k per bucket, so no task ever holds more than one bucket of one
    group; the final ranking sees at most k x buckets candidates per group.
    """
    order = [F.col("rows").desc(), F.col("value").asc_nulls_first()]
    bucket = F.pmod(F.xxhash64("value"), F.lit(buckets))
    w1 = Window.partitionBy(*group, bucket).orderBy(*order)
    first = counted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (first.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)
            .drop("_r"))
