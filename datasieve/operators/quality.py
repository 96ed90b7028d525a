"""Quality metrics and gates, all computed as DataFrames.

Table-level metrics are global aggregates (one partial row per task, no wide
shuffle). Key-level checks (duplicates, orphans, cascades) group by the key
first, so a key held by a third of all rows becomes one partially aggregated
row per task before any join; the joins then match distinct keys only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..contracts import Contract
from ..functions.parsing import parse_datetime, parse_number, quote, sql_string


def pct(part: Column, whole: Column) -> Column:
    """100 x part / whole, unrounded; 0.0 when whole is 0."""
    return F.coalesce(F.try_divide(part.cast("double") * 100.0, whole.cast("double")),
                      F.lit(0.0))


def row_accounting(df: DataFrame, contract: Contract, table_name: str | None = None) -> DataFrame:
    """rows_in, rows_out (rows kept by the contract) and rows_dropped; one pass."""
    return df.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(contract.keep()).alias("rows_out"),
    ).select(
        F.lit(table_name or contract.table).alias("table_name"), "rows_in", "rows_out",
        (F.col("rows_in") - F.col("rows_out")).alias("rows_dropped"),
    )


def gate_status(rows_in: Column, rows_out: Column, threshold: Column) -> Column:
    """empty, all_invalid, below_threshold or passed, tested in that order.

    The percentage is compared unrounded, as rows_out x 100 < threshold x
    rows_in, so a table exactly on its threshold passes.
    """
    return (
        F.when(rows_in == 0, F.lit("empty"))
        .when(rows_out == 0, F.lit("all_invalid"))
        .when(rows_out.cast("double") * 100.0 < threshold * rows_in.cast("double"),
              F.lit("below_threshold"))
        .otherwise(F.lit("passed"))
    )


def quality_gate(accounting: DataFrame, thresholds: dict[str, float]) -> DataFrame:
    """Judge row accounting (table_name, rows_in, rows_out) against thresholds."""
    th = F.create_map(*[x for k, v in thresholds.items() for x in (F.lit(k), F.lit(float(v)))])
    threshold = F.element_at(th, F.col("table_name"))
    return accounting.select(
        "table_name", "rows_in", "rows_out",
        F.bround(pct(F.col("rows_out"), F.col("rows_in")), 2).alias("valid_pct"),
        threshold.alias("threshold"),
        gate_status(F.col("rows_in"), F.col("rows_out"), threshold).alias("gate"),
    )


def check_thresholds(metrics: DataFrame, limits: DataFrame) -> DataFrame:
    """Test metrics against inclusive floors and ceilings.

    ``metrics`` has (table_name, metric, value); ``limits`` has (metric,
    limit, kind) with kind 'floor' (value >= limit passes) or 'ceiling'
    (value <= limit passes), optionally per table_name (null
    applies to all tables). Spark chooses the join strategy from the sizes it
    knows or measures; a few limit rows end up broadcast.
    """
    lim = limits
    if "table_name" not in lim.columns:
        lim = lim.withColumn("table_name", F.lit(None).cast("string"))
    lim = lim.withColumnRenamed("table_name", "_limit_table")
    joined = metrics.join(
        lim,
        (metrics["metric"] == lim["metric"])
        & (lim["_limit_table"].isNull() | (lim["_limit_table"] == metrics["table_name"])),
        "inner",
    )
    v, t = metrics["value"], lim["limit"]
    passed = F.when(lim["kind"] == "floor", v >= t).otherwise(v <= t)
    return joined.select(
        metrics["table_name"], metrics["metric"], v.alias("value"), t.alias("limit"),
        lim["kind"], F.coalesce(passed, F.lit(False)).alias("passed"),
    )


def null_rates(df: DataFrame, table_name: str, critical: Sequence[str],
               critical_limit: float = 5.0, other_limit: float = 30.0) -> DataFrame:
    """Null share of every column against a limit; one pass per table."""
    cols = list(df.columns)
    aggs = ["count(1) AS _rows"] + [f"count_if({quote(c)} IS NULL) AS _n{i}"
                                    for i, c in enumerate(cols)]
    rows = ", ".join(
        f"named_struct('column_name', {sql_string(c)}, 'nulls', _n{i}, "
        f"'critical', {str(c in critical).lower()})" for i, c in enumerate(cols))
    null_pct = "coalesce(try_divide(nulls * 100.0D, rows), 0.0D)"
    limit = f"CASE WHEN critical THEN {float(critical_limit)}D ELSE {float(other_limit)}D END"
    return (
        df.selectExpr(*aggs)
        .selectExpr("_rows AS rows", f"inline(array({rows}))")
        .selectExpr(f"{sql_string(table_name)} AS table_name", "column_name", "rows", "nulls",
                    f"{null_pct} AS null_pct", "critical", f"{limit} AS `limit`",
                    f"{null_pct} <= {limit} AS passed")
    )


def duplicate_rate(df: DataFrame, table_name: str, keys: Sequence[str],
                   limit: float = 1.0) -> DataFrame:
    """Share of rows repeating a key (nulls equal), against a limit.

    One hash aggregation on the key with map-side combine, then a global sum.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    out = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
    )
    dup = F.col("rows") - F.col("distinct_keys")
    dup_pct = pct(dup, F.col("rows"))
    return out.select(
        F.lit(table_name).alias("table_name"),
        F.array(*[F.lit(k) for k in keys]).alias("key_columns"),
        "rows", "distinct_keys", dup.alias("duplicate_rows"), dup_pct.alias("duplicate_pct"),
        (dup_pct <= limit).alias("passed"),
    )


def drop_rate(accounting: DataFrame, limit: float = 20.0) -> DataFrame:
    """Share of rows dropped by cleaning, from row accounting, against a limit."""
    drop_pct = pct(F.col("rows_dropped"), F.col("rows_in"))
    return accounting.select(
        "table_name", "rows_in", "rows_dropped", drop_pct.alias("drop_pct"),
        F.lit(float(limit)).alias("limit"), (drop_pct <= limit).alias("passed"),
    )


def range_counts(df: DataFrame, table_name: str, column: str, value: Column,
                 low, high) -> DataFrame:
    """in_range, out_of_range and unparsable counts of a parsed value."""
    return df.agg(
        F.count_if(value.isNotNull() & value.between(low, high)).alias("in_range"),
        F.count_if(value.isNotNull() & ~value.between(low, high)).alias("out_of_range"),
        F.count_if(value.isNull()).alias("unparsable"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
             "in_range", "out_of_range", "unparsable")


def date_range_counts(df: DataFrame, table_name: str, column: str, first_day: str,
                      last_day: str) -> DataFrame:
    """Range counts of a date-time column by calendar day; the last day counts whole."""
    day = F.to_date(parse_datetime(column))
    return range_counts(df, table_name, column, day, F.lit(first_day).cast("date"),
                        F.lit(last_day).cast("date"))


def number_range_counts(df: DataFrame, table_name: str, column: str, low: float,
                        high: float) -> DataFrame:
    return range_counts(df, table_name, column, parse_number(column), low, high)


def orphans(child: DataFrame, child_table: str, child_column: str,
            parent: DataFrame, parent_table: str, parent_column: str) -> DataFrame:
    """Child rows whose non-null key matches no parent key.

    The child is first reduced to (key, rows) and the parent to its distinct
    keys, so the join matches each key once whatever its frequency.
    """
    k = "_key"
    child_keys = child.groupBy(F.col(child_column).alias(k)).agg(F.count(F.lit(1)).alias("_n"))
    parent_keys = (parent.select(F.col(parent_column).alias(k)).where(F.col(k).isNotNull())
                   .distinct().withColumn("_hit", F.lit(True)))
    joined = child_keys.join(parent_keys, k, "left")
    out = joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col(k).isNull(), F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("null_keys"),
        F.coalesce(F.sum(F.when(F.col(k).isNotNull() & F.col("_hit").isNull(), F.col("_n"))),
                   F.lit(0)).cast("bigint").alias("orphan_rows"),
    )
    return out.select(
        F.lit(child_table).alias("child_table"), F.lit(child_column).alias("child_column"),
        F.lit(parent_table).alias("parent_table"), "child_rows", "null_keys", "orphan_rows",
        pct(F.col("orphan_rows"), F.col("child_rows")).alias("orphan_pct"),
    )


def key_status(parent: DataFrame, contract: Contract, key: str) -> DataFrame:
    """Per distinct non-null parent key: does some kept row carry it?"""
    return (parent.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.max(contract.keep()).alias("_good")))


def cascade_keep(child: DataFrame, status: DataFrame, key: str) -> DataFrame:
    """Child rows whose key belongs to a kept parent row (a left semi-join)."""
    good = status.where(F.col("_good")).select(key)
    return child.join(good, key, "left_semi")


def cascade_counts(child: DataFrame, table_name: str, status: DataFrame, key: str) -> DataFrame:
    """rows_in, kept, dropped_rejected and dropped_missing of one child table."""
    child_keys = child.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    joined = child_keys.join(status, key, "left")
    n = F.col("_n")
    return joined.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("rows_in"),
        F.coalesce(F.sum(F.when(F.col("_good"), n)), F.lit(0)).cast("bigint").alias("kept"),
        F.coalesce(F.sum(F.when(~F.col("_good"), n)), F.lit(0)).cast("bigint")
        .alias("dropped_rejected"),
        F.coalesce(F.sum(F.when(F.col("_good").isNull(), n)), F.lit(0)).cast("bigint")
        .alias("dropped_missing"),
    ).select(F.lit(table_name).alias("table_name"), "rows_in", "kept", "dropped_rejected",
             "dropped_missing")


def reject_reasons(df: DataFrame, contract: Contract, table_name: str | None = None) -> DataFrame:
    """Rejected rows counted by the exact sorted set of failing columns."""
    return reject_reasons_of([(df, contract, table_name or contract.table)])


def reject_reasons_of(items) -> DataFrame:
    """Reject signatures of several (df, contract, table_name) in one aggregation."""
    frames = [
        df.where(~con.keep()).selectExpr(f"{sql_string(table)} AS table_name",
                                         f"{con.failed_columns_sql()} AS signature")
        for df, con, table in items
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return (out.groupBy("table_name", "signature").agg(F.count(F.lit(1)).alias("rows"))
            .select("table_name", "signature", "rows"))


def quality_by_group(df: DataFrame, contract: Contract, group: Column, name: str) -> DataFrame:
    """rows, kept, rejected and valid % per group value (null is one group)."""
    return (
        df.groupBy(group.alias(name))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(contract.keep()).alias("kept"))
        .select(name, "rows", "kept", (F.col("rows") - F.col("kept")).alias("rejected"),
                F.bround(pct(F.col("kept"), F.col("rows")), 2).alias("valid_pct"))
    )
