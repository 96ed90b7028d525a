"""Cleaning operators: keep, split and reject rows by a contract's rules.

The keep condition of a contract is one boolean expression, so cleaning a
table is one narrow filter: no shuffle, no join, no second scan, however many
rules the table has. The reject-set operators (union of rule failures, one
reject per row, keyed removal) are expressed on the same single scan; the
keyed anti-join is only needed when rejects of one table remove rows of
another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..contracts import Contract
from ..functions.parsing import sql_string
from ..functions.rules import Rule


def clean(df: DataFrame, contract: Contract) -> DataFrame:
    """Rows passing every check, values unchanged, plus derived columns."""
    kept = contract.derive(df.where(contract.keep()))
    extra = [c for c in kept.columns if c not in contract.output_columns()]
    return kept.select(*contract.output_columns(), *extra)


def rejects(df: DataFrame, contract: Contract, errors_column: str = "_errors") -> DataFrame:
    """Rows failing some check, raw, with the sorted names of the failing columns."""
    return df.where(~contract.keep()).withColumn(errors_column, contract.failed_columns())


def split(df: DataFrame, column: str, rule: Rule) -> tuple[DataFrame, DataFrame]:
    """(valid, invalid) rows of one rule; a skipped null is in neither."""
    c = F.col(column)
    valid = df.where(c.isNotNull() & rule.passes(column))
    invalid = df.where(~rule.passes(column))
    return valid, invalid


def label_split(df: DataFrame, column: str, rule: Rule, label: str = "branch") -> DataFrame:
    """Both branches of ``split`` in one pass, named by a ``label`` column."""
    c = F.col(column)
    in_a_branch = c.isNotNull() | ~F.lit(rule.skip_null)
    return df.where(in_a_branch).withColumn(
        label, F.when(rule.passes(column), F.lit("valid")).otherwise(F.lit("invalid")))


def with_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """A unique, non-consecutive 64-bit id per row, exact repeats included.

    The id encodes the partition and the position within it, so it costs no
    shuffle; it is stable for a given input split, which is what task retries
    of a file scan see.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def failed_checks(contract: Contract) -> Column:
    """Array of (failed_column, rule) structs for the checks a row fails."""
    items = ", ".join(
        f"CASE WHEN NOT {chk.passes_sql()} THEN named_struct('failed_column', "
        f"{sql_string(chk.column)}, 'rule', {sql_string(chk.rule.name)}) END"
        for chk in contract.checks)
    return F.expr(f"array_compact(array({items}))")


def rejects_union(df: DataFrame, contract: Contract) -> DataFrame:
    """One row per failed check per input row: the row plus the column and rule.

    Equivalent to the UNION ALL of every rule's invalid rows, computed in one
    scan: failing rows are exploded over their failed checks.
    """
    cols = list(df.columns)
    failed = df.where(~contract.keep()).select(
        *cols, F.explode(failed_checks(contract)).alias("_failed"))
    return failed.select(*cols, "_failed.failed_column", "_failed.rule")


def union_all(frames: list[DataFrame], like: DataFrame) -> DataFrame:
    """UNION ALL by column name; an empty frame shaped like ``like`` when none."""
    if not frames:
        return like.limit(0)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def rejects_dedup(df: DataFrame, contract: Contract) -> DataFrame:
    """Each failing row once, with its failing columns and their count."""
    return (
        df.where(~contract.keep())
        .withColumn("failed_columns", contract.failed_columns())
        .withColumn("n_failed", F.size("failed_columns").cast("bigint"))
    )


def dedup_by_key(rejected: DataFrame, key: str) -> DataFrame:
    """One reject per key however many rules it failed (a shuffle on ``key``)."""
    return rejected.dropDuplicates([key])


def remove_rejects(df: DataFrame, rejected: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key does not occur among ``rejected`` keys.

    A left anti equi-join: null keys never match, so they stay. Only the
    distinct non-null keys of the reject side take part in the join; at run
    time adaptive execution broadcasts that side when it measures small.
    """
    keys = rejected.select(key).where(F.col(key).isNotNull()).distinct()
    # Null keys match nothing; a second key spreads them over the tasks.
    others = [c for c in df.columns if c != key] or [key]
    spread = F.when(df[key].isNull(), F.pmod(F.xxhash64(*[df[c] for c in others]), F.lit(1024))).otherwise(0)
    keys = keys.select(F.col(key).alias("_key"), F.lit(0).cast("bigint").alias("_spread"))
    return df.join(keys, (df[key] == keys["_key"]) & (spread == keys["_spread"]), "left_anti")


def validate(df: DataFrame, contract: Contract) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(valid rows, invalid rows, stats) of one table.

    stats is one row: valid_rows, invalid_rows, valid_percentage (rounded
    half-even to 2 places, 0.0 for no rows) and validation_details, a map from
    each check's failure key to the number of rows failing it.
    It is one aggregate over the input, whatever the number of checks.
    """
    keep = contract.keep()
    aggs = [F.count(F.lit(1)).alias("_n"), F.count_if(keep).alias("_k")]
    aggs += [F.expr(f"count_if(NOT {chk.passes_sql()})").alias(f"_f{i}")
             for i, chk in enumerate(contract.checks)]
    details = F.create_map(*[x for i, chk in enumerate(contract.checks)
                             for x in (F.lit(chk.failure_key), F.col(f"_f{i}"))])
    n, k = F.col("_n"), F.col("_k")
    stats = df.agg(*aggs).select(
        k.alias("valid_rows"), (n - k).alias("invalid_rows"),
        F.coalesce(F.bround(F.try_divide(k * 100.0, n), 2), F.lit(0.0)).alias("valid_percentage"),
        details.alias("validation_details"))
    return clean(df, contract), rejects(df, contract), stats
