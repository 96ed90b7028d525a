"""Storage jobs: Parquet sinks and scans, quarantine, keyed upsert.

Each job writes under a fresh folder of the session's shared work area (see
``datasieve.session.work_dir``) unless given a location, and returns what it
wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import contracts as C
from ..functions.rule_sql import clean_sql, failed_columns_sql, keep_sql
from ..operators import cleaning
from ..operators.upsert import latest_per_key, merge
from ..session import work_dir
from ..sources.sinks import current_rows, read_parquet, replace_rows, write_parquet, write_quarantine
from ..sources.tables import conform, read_contract_table, table_path


def parquet_sink(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write order items as Snappy Parquet twice (the second replaces the first), read back."""
    items = read_contract_table(spark, tables_dir, C.ORDER_ITEMS)
    path = output_path or work_dir(spark, "parquet-sink")
    write_parquet(items, path)
    write_parquet(items, path)
    return read_parquet(spark, path, items.schema)


def parquet_partitioned_sink(spark: SparkSession, tables_dir: str,
                             output_path: str | None = None) -> DataFrame:
    """Write geolocation partitioned by state, replacing the dataset, read back."""
    geo = read_contract_table(spark, tables_dir, C.GEOLOCATION)
    path = output_path or work_dir(spark, "partitioned-sink")
    write_parquet(geo, path, "geolocation_state")
    return read_parquet(spark, path, geo.schema, "geolocation_state")


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products delivered as Parquet, read through the product contract and cleaned.

    The declared columns must all exist (MissingColumnsError otherwise);
    undeclared columns pass through after them.
    """
    raw = conform(spark.read.parquet(table_path(tables_dir, C.PRODUCTS.table)), C.PRODUCTS)
    return cleaning.clean(raw, C.PRODUCTS)


def quarantine_sink(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write rejected payment rows with their failing columns; read the quarantine back."""
    raw = read_contract_table(spark, tables_dir, C.PAYMENTS)
    path = output_path or work_dir(spark, "quarantine")
    write_quarantine(raw, C.PAYMENTS, path)
    return spark.read.parquet(path)


# Ranking of order versions, highest first: later delivery, carrier and
# approval times (valid yyyy-MM-dd HH:mm:ss text orders by time), then the
# greater status; remaining ties go to the greater whole row.
ORDER_RANKING = (
    "order_delivered_customer_date", "order_delivered_carrier_date", "order_approved_at",
    "order_status",
)


def published_text_schema(contract):
    """Text schema of a contract's output columns (declared plus derived)."""
    from pyspark.sql import types as T
    return T.StructType([T.StructField(c, T.StringType(), True)
                         for c in contract.output_columns()])


def upsert_into(spark: SparkSession, target: str, updates: DataFrame, key: str, ranking) -> None:
    """Merge ``updates`` into the replaceable table ``target`` by ``key``.

    A merge rewrites the whole table once, so merge large batches.
    """
    existing = current_rows(spark, target, updates.schema)
    replace_rows(spark, target, merge(existing, updates, key, ranking))


def upsert_orders(spark: SparkSession, target: str, updates: DataFrame) -> DataFrame:
    """Upsert cleaned orders into the target table; read back."""
    upsert_into(spark, target, updates, "order_id", [F.col(c) for c in ORDER_RANKING])
    return read_orders_target(spark, target)


def read_orders_target(spark: SparkSession, target: str) -> DataFrame:
    """The current version of every order."""
    return current_rows(spark, target, published_text_schema(C.ORDERS))


def orders_upsert(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Upsert the cleaned orders into a target keyed by order id, a new and empty one by default."""
    orders = cleaning.clean(read_contract_table(spark, tables_dir, C.ORDERS), C.ORDERS)
    return upsert_orders(spark, target or f"orders_{uuid.uuid4().hex}", orders)


# -- the same jobs in SQL, over the raw tables registered as views -----------------

PARQUET_SINK_SQL = "SELECT * FROM shop_order_items"

PARQUET_PARTITIONED_SINK_SQL = (
    "SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, "
    "CASE WHEN geolocation_state = '' THEN NULL ELSE geolocation_state END AS geolocation_state "
    "FROM shop_geolocation"
)

PARQUET_SCAN_SQL = clean_sql(C.PRODUCTS)

QUARANTINE_SINK_SQL = (
    f"SELECT {', '.join(C.PAYMENTS.columns)}, {failed_columns_sql(C.PAYMENTS)} AS _errors "
    f"FROM shop_payments WHERE NOT ({keep_sql(C.PAYMENTS)})"
)

_ORDER_OUT = C.ORDERS.output_columns()
ORDERS_UPSERT_SQL = (
    f"SELECT {', '.join(_ORDER_OUT)} FROM (SELECT *, row_number() OVER (PARTITION BY order_id "
    "ORDER BY " + ", ".join(f"{c} DESC NULLS LAST" for c in (*ORDER_RANKING, *_ORDER_OUT))
    + f") AS version FROM ({clean_sql(C.ORDERS)})) WHERE version = 1"
)
