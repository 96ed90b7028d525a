"""Quality report jobs over all eight raw tables.

Each per-table metric is one aggregate over one scan of that table; the
report unions the eight small results. Nothing but aggregated numbers leaves
the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import contracts as C
from ..functions.parsing import month_key, parse_number, quote, sql_string
from ..functions.rule_sql import (
    datetime_ok_sql, failed_columns_sql, keep_sql, number_sql, rule_sql,
)
from ..operators import profiling, quality
from ..operators.cleaning import validate
from ..operators.verdicts import rule_report as _rule_report
from ..operators.verdicts import union_frames, value_verdicts_of
from ..session import work_dir
from ..sources.tables import read_contract_table

THRESHOLDS = {c.table: c.threshold for c in C.CONTRACTS}


def _each(spark, tables_dir, fn, contracts=C.CONTRACTS) -> DataFrame:
    return union_frames([fn(read_contract_table(spark, tables_dir, con), con)
                         for con in contracts])


def rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, valid, invalid and skipped counts per checked column of every table."""
    return _each(spark, tables_dir, lambda df, con: _rule_report(df, con))


def row_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in, kept and dropped per table."""
    return _each(spark, tables_dir, lambda df, con: quality.row_accounting(df, con))


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each table's kept share judged against its minimum valid percentage."""
    return quality.quality_gate(row_accounting(spark, tables_dir), THRESHOLDS)


def drop_rate_check(spark: SparkSession, tables_dir: str, limit: float = 20.0) -> DataFrame:
    """Share of rows dropped by cleaning per table against a maximum (20%, 5% in production)."""
    return quality.drop_rate(row_accounting(spark, tables_dir), limit)


def null_rate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null share of every raw column: 5% limit for identifiers, 30% for others."""
    return _each(spark, tables_dir,
                 lambda df, con: quality.null_rates(df, con.table, con.identifiers))


def duplicate_rate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of rows repeating each table's business key, against 1%."""
    return _each(spark, tables_dir,
                 lambda df, con: quality.duplicate_rate(df, con.table, con.business_key))


def reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per table by the exact set of failing columns (one shuffle for all tables)."""
    return quality.reject_reasons_of([(read_contract_table(spark, tables_dir, con), con, con.table)
                                      for con in C.CONTRACTS])


def quality_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows, kept rows and valid share per purchase month."""
    orders = read_contract_table(spark, tables_dir, C.ORDERS)
    return quality.quality_by_group(orders, C.ORDERS,
                                    month_key("order_purchase_timestamp"), "month")


# Business period of the orders and plausible bounds of item money values.
ORDER_PERIOD = ("2016-09-01", "2018-10-31")
PRICE_BOUNDS = (0.0, 1_000_000.0)
FREIGHT_BOUNDS = (0.0, 10_000.0)


def rule_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase dates within the business period; price and freight within bounds."""
    orders = read_contract_table(spark, tables_dir, C.ORDERS)
    items = read_contract_table(spark, tables_dir, C.ORDER_ITEMS)
    return union_frames([
        quality.date_range_counts(orders, C.ORDERS.table, "order_purchase_timestamp",
                                  *ORDER_PERIOD),
        quality.number_range_counts(items, C.ORDER_ITEMS.table, "price", *PRICE_BOUNDS),
        quality.number_range_counts(items, C.ORDER_ITEMS.table, "freight_value",
                                    *FREIGHT_BOUNDS),
    ])


# Child-to-parent relations of the marketplace tables.
RELATIONS = (
    (C.ORDERS, "customer_id", C.CUSTOMERS, "customer_id"),
    (C.ORDER_ITEMS, "order_id", C.ORDERS, "order_id"),
    (C.ORDER_ITEMS, "product_id", C.PRODUCTS, "product_id"),
    (C.ORDER_ITEMS, "seller_id", C.SELLERS, "seller_id"),
    (C.PAYMENTS, "order_id", C.ORDERS, "order_id"),
    (C.REVIEWS, "order_id", C.ORDERS, "order_id"),
)


def orphan_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per relation: child rows whose key matches no parent row."""
    frames = []
    for child, ccol, parent, pcol in RELATIONS:
        frames.append(quality.orphans(
            read_contract_table(spark, tables_dir, child), child.table, ccol,
            read_contract_table(spark, tables_dir, parent), parent.table, pcol))
    return union_frames(frames)


CASCADE_CHILDREN = (C.ORDER_ITEMS, C.PAYMENTS, C.REVIEWS)


def cascade_frames(spark: SparkSession, tables_dir: str):
    """(counts, {child table: kept child rows}) of the order cascade.

    The status of the order keys is written once to the work folder, as every
    child table needs it twice: the order rules run over the orders once.
    """
    orders = read_contract_table(spark, tables_dir, C.ORDERS)
    status_path = work_dir(spark, "order-status")
    checked = quality.key_status(orders, C.ORDERS, "order_id")
    checked.write.parquet(status_path)
    status = spark.read.schema(checked.schema).parquet(status_path)
    counts, kept = [], {}
    for child in CASCADE_CHILDREN:
        rows = read_contract_table(spark, tables_dir, child)
        counts.append(quality.cascade_counts(rows, child.table, status, "order_id"))
        kept[child.table] = quality.cascade_keep(rows, status, "order_id")
    return union_frames(counts), kept


def cascade_rejects(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Child rows of rejected or missing orders dropped and accounted for.

    The kept rows of each child table are written as Parquet, one folder per
    table, under ``output_dir`` (a fresh work folder by default).
    """
    counts, kept = cascade_frames(spark, tables_dir)
    output_dir = output_dir or work_dir(spark, "cascade")
    for table, df in kept.items():
        df.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/{table}")
    return counts


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, empty, padded, distinct values and lengths of every raw column."""
    items = []
    for con in C.CONTRACTS:
        df = read_contract_table(spark, tables_dir, con)
        items.append((df, con.table, list(df.columns)))
    return profiling.column_profile_of(items)


# Business keys whose repeats are listed.
DUPLICATE_KEY_TABLES = (
    (C.CUSTOMERS, "customer_id"), (C.ORDERS, "order_id"), (C.REVIEWS, "review_id"),
    (C.PRODUCTS, "product_id"), (C.SELLERS, "seller_id"),
)


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every business key held by several rows: exact repeats or conflicting versions."""
    return union_frames([
        profiling.duplicate_keys(read_contract_table(spark, tables_dir, con), con.table, key)
        for con, key in DUPLICATE_KEY_TABLES
    ])


APPROX_DISTINCT_COLUMNS = (
    (C.CUSTOMERS, ("customer_id", "customer_unique_id")),
    (C.ORDERS, ("order_id",)),
    (C.ORDER_ITEMS, ("order_id", "product_id", "seller_id")),
    (C.PAYMENTS, ("order_id",)),
    (C.REVIEWS, ("review_id",)),
    (C.PRODUCTS, ("product_id",)),
    (C.SELLERS, ("seller_id",)),
    (C.GEOLOCATION, ("geolocation_zip_code_prefix",)),
)


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct business keys per table, one sketch pass per table."""
    return union_frames([
        profiling.approx_distinct(read_contract_table(spark, tables_dir, con), con.table, cols)
        for con, cols in APPROX_DISTINCT_COLUMNS
    ])


QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)
MONEY_COLUMNS = ((C.ORDER_ITEMS, "price"), (C.ORDER_ITEMS, "freight_value"),
                 (C.PAYMENTS, "payment_value"))


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the valid money values of each money column."""
    from ..functions.rules import MONEY
    frames = []
    for con, col in MONEY_COLUMNS:
        df = read_contract_table(spark, tables_dir, con)
        value = F.when(MONEY.passes(col), parse_number(col))
        frames.append(profiling.approx_quantiles(df, con.table, col, value, QUANTILES))
    return union_frames(frames)


def schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The narrowest type each raw text column's non-null values all fit."""
    return _each(spark, tables_dir, lambda df, con: profiling.infer_schema(df, con.table))


def top_invalid_values(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k most frequent rejected raw values of every checked column."""
    verdicts = value_verdicts_of([(read_contract_table(spark, tables_dir, con), con.table,
                                   con.checks) for con in C.CONTRACTS])
    invalid = verdicts.where(F.col("verdict") == "invalid")
    top = profiling.top_values(invalid, ["table_name", "column_name"], k)
    return top.select("table_name", "column_name", F.col("rank").cast("int"), "value", "rows")


#: The contracts a table is validated by: customers with their postal code.
VALIDATED = tuple(C.CUSTOMERS_WITH_ZIP if con is C.CUSTOMERS else con for con in C.CONTRACTS)


def validation_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table: valid and invalid rows, valid % and per-column failure counts."""
    return _each(spark, tables_dir, lambda df, con: validate(df, con)[2].select(
        F.lit(con.table).alias("table_name"), "*"), VALIDATED)


def _table_metrics(df, con) -> DataFrame:
    """valid_pct, drop_pct and the worst identifier null share of one table, one pass."""
    aggs = ["count(1) AS n", f"count_if({con.keep_sql()}) AS k"]
    aggs += [f"count_if({quote(c)} IS NULL) AS z{i}" for i, c in enumerate(con.identifiers)]
    items = [
        "named_struct('metric', 'valid_pct', 'value', coalesce(try_divide(k * 100.0D, n), 0.0D))",
        "named_struct('metric', 'drop_pct', "
        "'value', coalesce(try_divide((n - k) * 100.0D, n), 0.0D))",
    ]
    if con.identifiers:
        worst = (f"greatest({', '.join(f'z{i}' for i in range(len(con.identifiers)))})"
                 if len(con.identifiers) > 1 else "z0")
        items.append("named_struct('metric', 'critical_null_pct', "
                     f"'value', coalesce(try_divide({worst} * 100.0D, n), 0.0D))")
    return df.selectExpr(*aggs).selectExpr(f"{sql_string(con.table)} AS table_name",
                                           f"inline(array({', '.join(items)}))")


def threshold_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table metrics tested against inclusive floors and ceilings.

    Metrics: valid_pct (floor: the table's threshold), drop_pct (ceiling 20),
    duplicate_pct, the share of rows that repeat another whole row (ceiling
    1), and critical_null_pct, the largest null share of an identifier column
    (ceiling 5). Each table is read twice: one aggregate for the row metrics,
    one aggregation of whole rows for duplicates.
    """
    metrics = union_frames([_each(spark, tables_dir, _table_metrics), _each(spark, tables_dir, _repeated_rows)])
    limit_rows = [(t, "valid_pct", th, "floor") for t, th in THRESHOLDS.items()] + [
        (None, "drop_pct", 20.0, "ceiling"), (None, "duplicate_pct", 1.0, "ceiling"),
        (None, "critical_null_pct", 5.0, "ceiling")]
    limits = spark.createDataFrame(
        limit_rows, "table_name string, metric string, limit double, kind string")
    return quality.check_thresholds(metrics, limits)


def _repeated_rows(df, con) -> DataFrame:
    distinct = df.groupBy(*[F.col(quote(c)) for c in df.columns]).count()
    share = F.try_divide((F.sum("count") - F.count("*")) * 100.0, F.sum("count"))
    return distinct.agg(F.coalesce(share, F.lit(0.0)).alias("value")).select(
        F.lit(con.table).alias("table_name"), F.lit("duplicate_pct").alias("metric"), "value")


# -- the same reports in SQL, over the raw tables registered as views -----------

def _union(parts) -> str:
    return " UNION ALL ".join(parts)


def _rule_report_part(con, chk) -> str:
    c = chk.column
    valid = f"count_if({c} IS NOT NULL AND {rule_sql(chk.rule.name, c)})"
    skipped = f"count_if({c} IS NULL)" if chk.rule.skip_null else "0"
    return (
        f"SELECT '{con.table}' AS table_name, '{c}' AS column_name, '{chk.rule.name}' AS rule, "
        f"count(*) AS total, CAST({valid} AS BIGINT) AS valid, "
        f"CAST(count(*) - {valid} - {skipped} AS BIGINT) AS invalid, "
        f"CAST({skipped} AS BIGINT) AS null_skipped FROM {con.table}"
    )


RULE_REPORT_SQL = (
    "SELECT *, CASE WHEN total = 0 THEN 0.0 ELSE round(100.0 * valid / total, 2) END AS valid_pct, "
    "CASE WHEN total = 0 THEN 0.0 ELSE round(100.0 * invalid / total, 2) END AS invalid_pct "
    "FROM (" + _union(_rule_report_part(con, chk) for con in C.CONTRACTS for chk in con.checks)
    + ")"
)

ROW_ACCOUNTING_SQL = "SELECT table_name, rows_in, rows_out, rows_in - rows_out AS rows_dropped FROM (" + _union(
    f"SELECT '{con.table}' AS table_name, count(*) AS rows_in, "
    f"CAST(count_if({keep_sql(con)}) AS BIGINT) AS rows_out FROM {con.table}"
    for con in C.CONTRACTS
) + ")"

_THRESHOLD_CASE = "CASE table_name " + " ".join(
    f"WHEN '{t}' THEN {th}" for t, th in THRESHOLDS.items()) + " END"

QUALITY_GATE_SQL = (
    "SELECT table_name, rows_in, rows_out, "
    "CASE WHEN rows_in = 0 THEN 0.0 ELSE round_even(100.0 * rows_out / rows_in, 2) END AS valid_pct, "
    f"CAST({_THRESHOLD_CASE} AS DOUBLE) AS threshold, "
    "CASE WHEN rows_in = 0 THEN 'empty' WHEN rows_out = 0 THEN 'all_invalid' "
    f"WHEN rows_out * 100.0 < {_THRESHOLD_CASE} * rows_in THEN 'below_threshold' "
    f"ELSE 'passed' END AS gate FROM ({ROW_ACCOUNTING_SQL})"
)

DROP_RATE_CHECK_SQL = (
    "SELECT table_name, rows_in, rows_dropped, "
    "CASE WHEN rows_in = 0 THEN 0.0 ELSE 100.0 * rows_dropped / rows_in END AS drop_pct, "
    "20.0 AS \"limit\", "
    "(CASE WHEN rows_in = 0 THEN 0.0 ELSE 100.0 * rows_dropped / rows_in END) <= 20.0 AS passed "
    f"FROM ({ROW_ACCOUNTING_SQL})"
)

NULL_RATE_CHECK_SQL = (
    "SELECT table_name, column_name, rows, nulls, "
    "CASE WHEN rows = 0 THEN 0.0 ELSE 100.0 * nulls / rows END AS null_pct, critical, "
    "CASE WHEN critical THEN 5.0 ELSE 30.0 END AS \"limit\", "
    "(CASE WHEN rows = 0 THEN 0.0 ELSE 100.0 * nulls / rows END) "
    "<= (CASE WHEN critical THEN 5.0 ELSE 30.0 END) AS passed FROM ("
    + _union(
        f"SELECT '{con.table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
        f"CAST(count_if({c} IS NULL) AS BIGINT) AS nulls, {str(c in con.identifiers).lower()} "
        f"AS critical FROM {con.table}"
        for con in C.CONTRACTS for c in con.columns)
    + ")"
)

DUPLICATE_RATE_CHECK_SQL = (
    "SELECT table_name, key_columns, rows, distinct_keys, rows - distinct_keys AS duplicate_rows, "
    "CASE WHEN rows = 0 THEN 0.0 ELSE 100.0 * (rows - distinct_keys) / rows END AS duplicate_pct, "
    "(CASE WHEN rows = 0 THEN 0.0 ELSE 100.0 * (rows - distinct_keys) / rows END) <= 1.0 AS passed "
    "FROM (" + _union(
        f"SELECT '{con.table}' AS table_name, "
        f"[{', '.join(repr(k) for k in con.business_key)}] AS key_columns, "
        f"(SELECT count(*) FROM {con.table}) AS rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(con.business_key)} FROM {con.table})) "
        "AS distinct_keys"
        for con in C.CONTRACTS)
    + ")"
)

REJECT_REASONS_SQL = _union(
    f"SELECT '{con.table}' AS table_name, {failed_columns_sql(con)} AS signature, count(*) AS rows "
    f"FROM {con.table} WHERE NOT ({keep_sql(con)}) GROUP BY ALL"
    for con in C.CONTRACTS
)

QUALITY_BY_MONTH_SQL = (
    "SELECT month, count(*) AS rows, CAST(count_if(k) AS BIGINT) AS kept, "
    "CAST(count(*) - count_if(k) AS BIGINT) AS rejected, "
    "round_even(100.0 * count_if(k) / count(*), 2) AS valid_pct FROM ("
    f"SELECT CASE WHEN {datetime_ok_sql('order_purchase_timestamp')} "
    "THEN substr(order_purchase_timestamp, 1, 7) END AS month, "
    f"{keep_sql(C.ORDERS)} AS k FROM shop_orders) GROUP BY month"
)


def _range_sql(table: str, column: str, value: str, low: str, high: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
        f"CAST(count_if(v IS NOT NULL AND v BETWEEN {low} AND {high}) AS BIGINT) AS in_range, "
        f"CAST(count_if(v IS NOT NULL AND NOT (v BETWEEN {low} AND {high})) AS BIGINT) "
        "AS out_of_range, CAST(count_if(v IS NULL) AS BIGINT) AS unparsable "
        f"FROM (SELECT {value} AS v FROM {table})"
    )


RULE_RANGE_SQL = _union([
    _range_sql("shop_orders", "order_purchase_timestamp",
               f"CASE WHEN {datetime_ok_sql('order_purchase_timestamp')} "
               "THEN CAST(substr(order_purchase_timestamp, 1, 10) AS DATE) END",
               f"DATE '{ORDER_PERIOD[0]}'", f"DATE '{ORDER_PERIOD[1]}'"),
    _range_sql("shop_order_items", "price", number_sql("price"), "0", "1000000"),
    _range_sql("shop_order_items", "freight_value", number_sql("freight_value"), "0", "10000"),
])

ORPHAN_CHECK_SQL = _union(
    f"SELECT '{child.table}' AS child_table, '{ccol}' AS child_column, "
    f"'{parent.table}' AS parent_table, count(*) AS child_rows, "
    f"CAST(count_if({ccol} IS NULL) AS BIGINT) AS null_keys, "
    f"CAST(count_if({ccol} IS NOT NULL AND {ccol} NOT IN "
    f"(SELECT {pcol} FROM {parent.table} WHERE {pcol} IS NOT NULL)) AS BIGINT) AS orphan_rows, "
    f"CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count_if({ccol} IS NOT NULL AND {ccol} NOT IN "
    f"(SELECT {pcol} FROM {parent.table} WHERE {pcol} IS NOT NULL)) / count(*) END AS orphan_pct "
    f"FROM {child.table}"
    for child, ccol, parent, pcol in RELATIONS
)

CASCADE_REJECTS_SQL = _union(
    f"SELECT '{child.table}' AS table_name, count(*) AS rows_in, "
    "CAST(count_if(s.good) AS BIGINT) AS kept, "
    "CAST(count_if(NOT s.good) AS BIGINT) AS dropped_rejected, "
    "CAST(count_if(s.good IS NULL) AS BIGINT) AS dropped_missing "
    f"FROM {child.table} c LEFT JOIN (SELECT order_id, bool_or({keep_sql(C.ORDERS)}) AS good "
    "FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id) s ON c.order_id = s.order_id"
    for child in CASCADE_CHILDREN
)

COLUMN_PROFILE_SQL = _union(
    f"SELECT '{con.table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
    f"CAST(count_if({c} IS NULL) AS BIGINT) AS nulls, CAST(count_if({c} = '') AS BIGINT) AS empty, "
    f"CAST(count_if({c} <> '' AND regexp_matches({c}, '^\\s|\\s$')) AS BIGINT) AS padded, "
    f"count(DISTINCT {c}) AS distinct_values, CAST(min(length({c})) AS INTEGER) AS min_length, "
    f"CAST(max(length({c})) AS INTEGER) AS max_length FROM {con.table}"
    for con in C.CONTRACTS for c in con.columns
)

DUPLICATE_KEYS_SQL = _union(
    f"SELECT '{con.table}' AS table_name, o.k AS key_value, o.occurrences, v.versions FROM "
    f"(SELECT {key} AS k, count(*) AS occurrences FROM {con.table} WHERE {key} IS NOT NULL "
    "GROUP BY 1 HAVING count(*) > 1) o JOIN "
    f"(SELECT {key} AS k, count(*) AS versions FROM (SELECT DISTINCT * FROM {con.table}) "
    "GROUP BY 1) v ON o.k = v.k"
    for con, key in DUPLICATE_KEY_TABLES
)

SCHEMA_INFERENCE_SQL = (
    "SELECT table_name, column_name, non_null, CASE WHEN non_null = 0 THEN 'string' "
    "WHEN as_bigint = non_null THEN 'bigint' WHEN as_double = non_null THEN 'double' "
    "WHEN as_timestamp = non_null THEN 'timestamp' ELSE 'string' END AS inferred_type FROM (" + _union(
        f"SELECT '{con.table}' AS table_name, '{c}' AS column_name, count({c}) AS non_null, "
        f"count(TRY_CAST(regexp_extract({c}, '{profiling.INTEGER_PATTERN}') AS BIGINT)) AS as_bigint, "
        f"count_if(regexp_matches({c}, '{profiling.DOUBLE_PATTERN}')) AS as_double, "
        f"count_if({datetime_ok_sql(c)}) AS as_timestamp FROM {con.table}"
        for con in C.CONTRACTS for c in con.columns) + ")"
)


def _top_invalid_part(con, chk) -> str:
    return (
        f"SELECT '{con.table}' AS table_name, '{chk.column}' AS column_name, "
        f"{chk.column} AS value, count(*) AS rows FROM {con.table} "
        f"WHERE NOT ({rule_sql(chk.rule.name, chk.column)}) GROUP BY {chk.column}"
    )


TOP_INVALID_VALUES_SQL = (
    "SELECT table_name, column_name, CAST(rank AS INTEGER) AS rank, value, rows FROM ("
    "SELECT *, row_number() OVER (PARTITION BY table_name, column_name "
    "ORDER BY rows DESC, value ASC NULLS FIRST) AS rank FROM ("
    + _union(_top_invalid_part(con, chk) for con in C.CONTRACTS for chk in con.checks)
    + ")) WHERE rank <= 5"
)


def _identifier_nulls_sql(con) -> str:
    counts = [f"count_if({c} IS NULL)" for c in con.identifiers]
    worst = f"greatest({', '.join(counts)})" if len(counts) > 1 else counts[0]
    return (f"SELECT '{con.table}' AS table_name, 'critical_null_pct' AS metric, "
            f"CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * {worst} / count(*) END AS value "
            f"FROM {con.table}")


_LIMITS_SQL = (
    "(SELECT * FROM (VALUES "
    + ", ".join(f"('{t}', 'valid_pct', {th}, 'floor')" for t, th in THRESHOLDS.items())
    + ", (NULL, 'drop_pct', 20.0, 'ceiling'), (NULL, 'duplicate_pct', 1.0, 'ceiling'), "
    "(NULL, 'critical_null_pct', 5.0, 'ceiling')) AS l(limit_table, metric, bound, kind))"
)

THRESHOLD_CHECK_SQL = (
    "SELECT m.table_name, m.metric, CAST(m.value AS DOUBLE) AS value, "
    "CAST(l.bound AS DOUBLE) AS \"limit\", l.kind, "
    "coalesce(CASE WHEN l.kind = 'floor' THEN m.value >= l.bound "
    "ELSE m.value <= l.bound END, false) AS passed FROM ("
    "SELECT table_name, 'valid_pct' AS metric, "
    "CASE WHEN rows_in = 0 THEN 0.0 ELSE 100.0 * rows_out / rows_in END AS value "
    f"FROM ({ROW_ACCOUNTING_SQL}) UNION ALL "
    "SELECT table_name, 'drop_pct' AS metric, "
    "CASE WHEN rows_in = 0 THEN 0.0 ELSE 100.0 * rows_dropped / rows_in END AS value "
    f"FROM ({ROW_ACCOUNTING_SQL}) UNION ALL "
    + _union(f"SELECT '{con.table}' AS table_name, 'duplicate_pct' AS metric, CASE WHEN count(*) = 0 THEN 0.0 "
             f"ELSE 100.0 * (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {con.table}))) / count(*) END "
             f"AS value FROM {con.table}" for con in C.CONTRACTS) + " UNION ALL "
    + _union(_identifier_nulls_sql(con) for con in C.CONTRACTS if con.identifiers)
    + f") m JOIN {_LIMITS_SQL} l ON m.metric = l.metric "
    "AND (l.limit_table IS NULL OR l.limit_table = m.table_name)"
)


def _validation_sql(con) -> str:
    keep = keep_sql(con)
    names = ", ".join(f"'{chk.failure_key}'" for chk in con.checks)
    fails = ", ".join(f"CAST(count_if(NOT {rule_sql(chk.rule.name, chk.column)}) AS BIGINT)"
                      for chk in con.checks)
    return (
        f"SELECT '{con.table}' AS table_name, CAST(count_if({keep}) AS BIGINT) AS valid_rows, "
        f"CAST(count(*) - count_if({keep}) AS BIGINT) AS invalid_rows, "
        f"CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(100.0 * count_if({keep}) / count(*), 2) "
        f"END AS valid_percentage, MAP([{names}], [{fails}]) AS validation_details FROM {con.table}"
    )


VALIDATION_RESULT_SQL = _union(_validation_sql(con) for con in VALIDATED)
