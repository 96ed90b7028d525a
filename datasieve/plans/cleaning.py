"""Cleaning jobs: clean each marketplace table, verdicts of each rule, rejects.

Every job reads its raw tables from ``tables_dir`` (``<table>.parquet``) and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import contracts as C
from ..contracts import Check, Contract
from ..functions import rules as R
from ..functions.parsing import month_key
from ..functions.rule_sql import (
    clean_sql, datetime_ok_sql, failed_columns_sql, keep_sql, rule_sql, value_verdicts_sql,
)
from ..operators import cleaning
from ..operators.verdicts import value_verdicts_of
from ..sources.tables import read_contract_table


def _clean(spark: SparkSession, tables_dir: str, contract: Contract) -> DataFrame:
    return cleaning.clean(read_contract_table(spark, tables_dir, contract), contract)


def clean_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with valid ids and a known state code."""
    return _clean(spark, tables_dir, C.CUSTOMERS)


def clean_customers_with_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers as above that also carry a five-digit postal code."""
    return cleaning.clean(read_contract_table(spark, tables_dir, C.CUSTOMERS),
                          C.CUSTOMERS_WITH_ZIP)


def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid orders with their purchase month key."""
    return _clean(spark, tables_dir, C.ORDERS)


def clean_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order items with valid ids, shipping date and money values."""
    return _clean(spark, tables_dir, C.ORDER_ITEMS)


def clean_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments with a valid order id, known type, whole counts and money value."""
    return _clean(spark, tables_dir, C.PAYMENTS)


def clean_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews with valid ids, score and dates; comments untouched."""
    return _clean(spark, tables_dir, C.REVIEWS)


def clean_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with a valid id, known or missing category and positive measures."""
    return _clean(spark, tables_dir, C.PRODUCTS)


def clean_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sellers with a valid seller id."""
    return _clean(spark, tables_dir, C.SELLERS)


def clean_geolocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geolocation points with coordinates in range and a known state."""
    return _clean(spark, tables_dir, C.GEOLOCATION)


def monthly_valid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid orders counted per purchase month.

    One scan and one hash aggregation on a key of a few hundred values: each
    task sends one partial count per month, whatever the table size.
    """
    return (clean_orders(spark, tables_dir)
            .groupBy(C.PURCHASE_MONTH).agg(F.count(F.lit(1)).alias("orders")))


def purchase_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's purchase month key, or null for a bad purchase time."""
    orders = read_contract_table(spark, tables_dir, C.ORDERS)
    return orders.select("order_id", "order_purchase_timestamp",
                         month_key("order_purchase_timestamp").alias(C.PURCHASE_MONTH))


# -- verdicts of each rule on the columns the cleaners check ------------------

def _checked(rule_name: str, contracts: tuple[Contract, ...]) -> list[tuple[Contract, list[Check]]]:
    out = []
    for con in contracts:
        checks = [chk for chk in con.checks if chk.rule.name == rule_name]
        if checks:
            out.append((con, checks))
    return out


def rule_verdicts(spark: SparkSession, tables_dir: str, rule_name: str,
                  contracts: tuple[Contract, ...] = C.CONTRACTS) -> DataFrame:
    """Verdict per distinct raw value of every column checked by one rule."""
    return value_verdicts_of([(read_contract_table(spark, tables_dir, con), con.table, checks)
                              for con, checks in _checked(rule_name, contracts)])


def rule_id32(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts of the 32-character identifier rule."""
    return rule_verdicts(spark, tables_dir, "id32")


def rule_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts of the yyyy-MM-dd HH:mm:ss rule."""
    return rule_verdicts(spark, tables_dir, "datetime")


def rule_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts of the monetary rule."""
    return rule_verdicts(spark, tables_dir, "money")


def rule_positive_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts of the positive whole-number rule."""
    return rule_verdicts(spark, tables_dir, "positive_int")


def rule_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts of the state-code rule."""
    return rule_verdicts(spark, tables_dir, "state")


def rule_coordinate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts of the coordinate rule."""
    return rule_verdicts(spark, tables_dir, "coordinate")


def rule_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts of the product-category rule; nulls are skipped."""
    return rule_verdicts(spark, tables_dir, "category")


def rule_order_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts of the order-status rule; nulls are skipped."""
    return rule_verdicts(spark, tables_dir, "order_status")


def rule_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts of the payment-type rule; nulls are skipped."""
    return rule_verdicts(spark, tables_dir, "payment_type")


def rule_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts of the review-score rule."""
    return rule_verdicts(spark, tables_dir, "score")


# Postal codes are checked by no default cleaner; the rule is applied to every
# zip column of the tables that carry one.
ZIP_COLUMNS = (
    (C.CUSTOMERS, "customer_zip_code_prefix"),
    (C.SELLERS, "seller_zip_code_prefix"),
    (C.GEOLOCATION, "geolocation_zip_code_prefix"),
)


def rule_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts of the five-digit postal-code rule on every zip column."""
    return value_verdicts_of([(read_contract_table(spark, tables_dir, con), con.table,
                               [Check(col, R.ZIP)]) for con, col in ZIP_COLUMNS])


# -- splits and reject sets ------------------------------------------------------

def rule_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders labelled valid or invalid by the status rule; null statuses absent."""
    orders = read_contract_table(spark, tables_dir, C.ORDERS)
    return cleaning.label_split(orders, "order_status", R.ORDER_STATUS)


def row_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order-item row with a unique 64-bit row id."""
    return cleaning.with_row_id(read_contract_table(spark, tables_dir, C.ORDER_ITEMS))


def rejects_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per failed order rule per order row, naming column and rule."""
    return cleaning.rejects_union(read_contract_table(spark, tables_dir, C.ORDERS), C.ORDERS)


def rejects_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each failing order row once, with its failed columns and their count."""
    return cleaning.rejects_dedup(read_contract_table(spark, tables_dir, C.ORDERS), C.ORDERS)


def remove_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order items whose order id is not among the rejected orders."""
    orders = read_contract_table(spark, tables_dir, C.ORDERS)
    items = read_contract_table(spark, tables_dir, C.ORDER_ITEMS)
    return cleaning.remove_rejects(items, orders.where(~C.ORDERS.keep()), "order_id")


# -- the same jobs in SQL, over the raw tables registered as views -------------

CLEAN_CUSTOMERS_SQL = clean_sql(C.CUSTOMERS)
CLEAN_CUSTOMERS_WITH_ZIP_SQL = clean_sql(C.CUSTOMERS_WITH_ZIP, "shop_customers")
CLEAN_ORDERS_SQL = clean_sql(C.ORDERS)
CLEAN_ORDER_ITEMS_SQL = clean_sql(C.ORDER_ITEMS)
CLEAN_PAYMENTS_SQL = clean_sql(C.PAYMENTS)
CLEAN_REVIEWS_SQL = clean_sql(C.REVIEWS)
CLEAN_PRODUCTS_SQL = clean_sql(C.PRODUCTS)
CLEAN_SELLERS_SQL = clean_sql(C.SELLERS)
CLEAN_GEOLOCATION_SQL = clean_sql(C.GEOLOCATION)

MONTHLY_VALID_ORDERS_SQL = (
    "SELECT order_purchase_month_and_year, count(*) AS orders "
    f"FROM ({CLEAN_ORDERS_SQL}) GROUP BY order_purchase_month_and_year"
)

PURCHASE_MONTH_SQL = (
    "SELECT order_id, order_purchase_timestamp, "
    f"CASE WHEN {datetime_ok_sql('order_purchase_timestamp')} "
    "THEN substr(order_purchase_timestamp, 1, 7) END AS order_purchase_month_and_year "
    "FROM shop_orders"
)


def _verdicts_sql(rule_name: str) -> str:
    return " UNION ALL ".join(
        value_verdicts_sql(con.table, [(chk.column, rule_name) for chk in checks])
        for con, checks in _checked(rule_name, C.CONTRACTS)
    )


RULE_ID32_SQL = _verdicts_sql("id32")
RULE_DATETIME_SQL = _verdicts_sql("datetime")
RULE_MONEY_SQL = _verdicts_sql("money")
RULE_POSITIVE_INT_SQL = _verdicts_sql("positive_int")
RULE_STATE_SQL = _verdicts_sql("state")
RULE_COORDINATE_SQL = _verdicts_sql("coordinate")
RULE_CATEGORY_SQL = _verdicts_sql("category")
RULE_ORDER_STATUS_SQL = _verdicts_sql("order_status")
RULE_PAYMENT_TYPE_SQL = _verdicts_sql("payment_type")
RULE_SCORE_SQL = _verdicts_sql("score")
RULE_ZIP_SQL = " UNION ALL ".join(
    value_verdicts_sql(con.table, [(col, "zip")]) for con, col in ZIP_COLUMNS)

_ORDER_COLS = ", ".join(C.ORDERS.columns)

RULE_SPLIT_SQL = (
    f"SELECT {_ORDER_COLS}, CASE WHEN {rule_sql('order_status', 'order_status')} "
    "THEN 'valid' ELSE 'invalid' END AS branch FROM shop_orders WHERE order_status IS NOT NULL"
)

REJECTS_UNION_SQL = " UNION ALL ".join(
    f"SELECT {_ORDER_COLS}, '{chk.column}' AS failed_column, '{chk.rule.name}' AS rule "
    f"FROM shop_orders WHERE NOT {rule_sql(chk.rule.name, chk.column)}"
    for chk in C.ORDERS.checks
)

REJECTS_DEDUP_SQL = (
    f"SELECT {_ORDER_COLS}, {failed_columns_sql(C.ORDERS)} AS failed_columns, "
    f"CAST(len({failed_columns_sql(C.ORDERS)}) AS BIGINT) AS n_failed "
    f"FROM shop_orders WHERE NOT ({keep_sql(C.ORDERS)})"
)

REMOVE_REJECTS_SQL = (
    "SELECT i.* FROM shop_order_items i WHERE i.order_id IS NULL OR i.order_id NOT IN "
    f"(SELECT order_id FROM shop_orders WHERE NOT ({keep_sql(C.ORDERS)}) "
    "AND order_id IS NOT NULL)"
)
