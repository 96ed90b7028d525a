"""Per-value verdicts and the per-column rule report.

Both read each table once. Verdicts unpivot the checked columns into
(column_name, value) pairs and aggregate them, so the rule is evaluated once
per distinct value after a map-side-combined shuffle; a value held by a third
of all rows costs one partial row per task. The report is a single global
aggregate of conditional counts for all checks of a table, reshaped into one
row per column without another pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..contracts import Check, Contract
from ..functions.parsing import quote, sql_string


def _unpivot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns
    ])
    return df.select(F.inline(pairs))


def value_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, value, rows) for every distinct raw value."""
    return value_counts_of([(df, table_name, columns)])


def value_counts_of(items: Sequence[tuple[DataFrame, str, Sequence[str]]]) -> DataFrame:
    """Distinct value counts of several tables' columns in one aggregation.

    Each table is unpivoted into (table_name, column_name, value) rows; the
    union feeds a single hash aggregation, so partial aggregation runs inside
    every scan and all tables share one shuffle.
    """
    frames = [
        _unpivot(df, columns).selectExpr(f"{sql_string(table)} AS table_name", "column_name",
                                         "value")
        for df, table, columns in items
    ]
    return (union_frames(frames)
            .groupBy("table_name", "column_name", "value")
            .agg(F.count(F.lit(1)).alias("rows")))


def value_verdicts(df: DataFrame, table_name: str, checks: Sequence[Check]) -> DataFrame:
    """Verdict of each check's rule on every distinct raw value of its column."""
    return value_verdicts_of([(df, table_name, checks)])


def value_verdicts_of(items: Sequence[tuple[DataFrame, str, Sequence[Check]]]) -> DataFrame:
    """Verdicts for several tables at once: one aggregation, then the rule per value."""
    counted = value_counts_of([(df, table, [chk.column for chk in checks])
                               for df, table, checks in items])
    branches = " ".join(
        f"WHEN table_name = {sql_string(table)} AND column_name = {sql_string(chk.column)} "
        f"THEN {chk.rule.verdict_sql('value')}"
        for _, table, checks in items for chk in checks)
    return counted.withColumn("verdict", F.expr(f"CASE {branches} END"))


def union_frames(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def rule_report(df: DataFrame, contract: Contract, table_name: str | None = None) -> DataFrame:
    """One row per checked column: total, valid, invalid, skipped and percentages.

    Each column is judged on its own, so the counts of different columns
    overlap. valid + invalid + null_skipped = total. One global aggregate per
    table, reshaped into rows with ``inline``.
    """
    table_name = table_name or contract.table
    aggs = ["count(1) AS _total"]
    rows = []
    for i, chk in enumerate(contract.checks):
        ref = quote(chk.column)
        aggs.append(f"count_if({ref} IS NOT NULL AND {chk.passes_sql()}) AS _v{i}")
        skipped = f"count_if({ref} IS NULL)" if chk.rule.skip_null else "CAST(0 AS BIGINT)"
        aggs.append(f"{skipped} AS _s{i}")
        rows.append(f"named_struct('column_name', {sql_string(chk.column)}, "
                    f"'rule', {sql_string(chk.rule.name)}, 'valid', _v{i}, 'null_skipped', _s{i})")
    return (
        df.selectExpr(*aggs)
        .selectExpr("_total AS total", f"inline(array({', '.join(rows)}))")
        .selectExpr(
            f"{sql_string(table_name)} AS table_name", "column_name", "rule", "total", "valid",
            "total - valid - null_skipped AS invalid", "null_skipped",
            "coalesce(round(try_divide(valid * 100.0D, total), 2), 0.0D) AS valid_pct",
            "coalesce(round(try_divide((total - valid - null_skipped) * 100.0D, total), 2), 0.0D)"
            " AS invalid_pct",
        )
    )
