"""Landing-zone jobs over the object listing table ``landing_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..contracts import CONTRACTS
from ..sources import inventory
from ..sources.tables import read_table

LANDING_PREFIX = "s3://lz-market-raw-7f3a/landing/"
OUTPUT_PREFIX = "s3://lz-market-raw-7f3a/processed/"


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files").select("path", "size_bytes", "modified_at")


def file_list(spark: SparkSession, tables_dir: str, prefix: str = LANDING_PREFIX,
              suffix: str = ".csv") -> DataFrame:
    """Paths under the landing prefix ending in the suffix, without folder markers."""
    return inventory.file_list(_listing(spark, tables_dir), prefix, suffix)


def file_inventory(spark: SparkSession, tables_dir: str, prefix: str = LANDING_PREFIX,
                   suffix: str = ".csv") -> DataFrame:
    """Inventory of the CSV objects under the landing prefix."""
    return inventory.file_inventory(_listing(spark, tables_dir), prefix, suffix)


def file_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existence, size and modification time for every row of ``path_lookups``."""
    requests = read_table(spark, tables_dir, "path_lookups").select("request_id", "path")
    return inventory.file_lookup(requests, _listing(spark, tables_dir))


def file_routing(spark: SparkSession, tables_dir: str, prefix: str = LANDING_PREFIX,
                 output_prefix: str = OUTPUT_PREFIX) -> DataFrame:
    """Each listed CSV file routed to its table contract and output location."""
    return inventory.file_routing(_listing(spark, tables_dir), prefix, output_prefix)


def folder_stats(spark: SparkSession, tables_dir: str, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Storage statistics of the landing folder."""
    return inventory.folder_stats(_listing(spark, tables_dir), prefix)


def folder_stats_by_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage statistics of every folder of the listing."""
    return inventory.folder_stats_by_prefix(_listing(spark, tables_dir))


def landing_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which landed run folders hold all eight extracts, and what the others lack."""
    return inventory.landing_readiness(_listing(spark, tables_dir))


# -- the same jobs in SQL, over the tables registered as views --------------------

def _format_size_sql(c: str) -> str:
    return (
        f"CASE WHEN {c} < 1024 THEN CAST({c} AS VARCHAR) || ' B' "
        f"WHEN {c} < 1048576 THEN printf('%.2f KB', round_even({c} / 1024.0, 2)) "
        f"WHEN {c} < 1073741824 THEN printf('%.2f MB', round_even({c} / 1048576.0, 2)) "
        f"ELSE printf('%.2f GB', round_even({c} / 1073741824.0, 2)) END"
    )


_SELECTED = (f"FROM landing_files WHERE starts_with(path, '{LANDING_PREFIX}') "
             "AND NOT ends_with(path, '/')")

FILE_LIST_SQL = f"SELECT path {_SELECTED} AND ends_with(path, '.csv')"

FILE_INVENTORY_SQL = (
    "SELECT path, regexp_extract(path, '^(?:[^/]*/){3}(.*)$', 1) AS key, "
    "regexp_extract(path, '[^/]*$') AS name, size_bytes, "
    "round_even(size_bytes / 1024.0, 2) AS size_kb, round_even(size_bytes / 1048576.0, 2) AS size_mb, "
    "round_even(size_bytes / 1073741824.0, 4) AS size_gb, "
    f"{_format_size_sql('size_bytes')} AS size_formatted, modified_at AS last_modified "
    f"{_SELECTED} AND ends_with(path, '.csv')"
)

FILE_LOOKUP_SQL = (
    "SELECT r.request_id, r.path, l.path IS NOT NULL AS \"exists\", l.size_bytes, l.modified_at "
    "FROM path_lookups r LEFT JOIN landing_files l ON r.path = l.path"
)

_ROUTES_SQL = (
    "(VALUES ('shop_customers_dataset.csv', 'customers', 95.0, NULL, 'customers_dataset/'), "
    "('shop_orders_dataset.csv', 'orders', 95.0, 'order_purchase_month_and_year', 'orders_dataset/'), "
    "('shop_order_items_dataset.csv', 'order_items', 95.0, NULL, 'order_items_dataset/'), "
    "('shop_order_payments_dataset.csv', 'payments', 95.0, 'payment_type', 'order_payments_dataset/'), "
    "('shop_order_reviews_dataset.csv', 'reviews', 85.0, NULL, 'order_reviews_dataset/'), "
    "('shop_products_dataset.csv', 'products', 80.0, 'product_category_name', 'products_dataset/'), "
    "('shop_sellers_dataset.csv', 'sellers', 95.0, 'seller_state', 'sellers_dataset/'), "
    "('shop_geolocation_dataset.csv', 'geolocation', 90.0, 'geolocation_state', 'geolocation_dataset/')"
    ") AS r(file_name, table_name, threshold, partition_by, folder)"
)

FILE_ROUTING_SQL = (
    "SELECT f.path, f.name, r.table_name IS NOT NULL AS routed, r.table_name, "
    "CAST(r.threshold AS DOUBLE) AS threshold, r.partition_by, "
    f"CASE WHEN r.table_name IS NOT NULL THEN '{OUTPUT_PREFIX}' || r.folder || "
    "regexp_replace(f.name, '\\.csv$', '.parquet') END AS output_path "
    f"FROM (SELECT path, regexp_extract(path, '[^/]*$') AS name {_SELECTED} "
    f"AND ends_with(path, '.csv')) f LEFT JOIN {_ROUTES_SQL} ON f.name = r.file_name"
)


def _stats_sql(files: str, group: str) -> str:
    sel = f"{group}, " if group else ""
    gb = f"GROUP BY {group}" if group else ""
    return (
        f"SELECT {sel}total_files, total_bytes, round_even(total_bytes / 1024.0, 2) AS total_kb, "
        "round_even(total_bytes / 1048576.0, 2) AS total_mb, "
        "round_even(total_bytes / 1073741824.0, 2) AS total_gb, "
        f"{_format_size_sql('total_bytes')} AS total_formatted, "
        "CASE WHEN total_files = 0 THEN 0.0 "
        "ELSE round_even(total_bytes / total_files / 1048576.0, 2) END AS average_size_mb, "
        "largest_path, smallest_path FROM ("
        f"SELECT {sel}count(*) AS total_files, CAST(coalesce(sum(size_bytes), 0) AS BIGINT) "
        "AS total_bytes, arg_min(path, (-size_bytes, regexp_extract(path, '[^/]*$'), path)) "
        "AS largest_path, arg_min(path, (size_bytes, regexp_extract(path, '[^/]*$'), path)) "
        f"AS smallest_path FROM {files} {gb})"
    )


FOLDER_STATS_SQL = _stats_sql(f"(SELECT * {_SELECTED})", "")

FOLDER_STATS_BY_PREFIX_SQL = _stats_sql(
    "(SELECT *, regexp_extract(path, '^(.*/)', 1) AS folder FROM landing_files "
    "WHERE NOT ends_with(path, '/'))", "folder")

_EXTRACTS = "[" + ", ".join(f"'{name}'" for name in sorted(c.file_name() for c in CONTRACTS)) + "]"
LANDING_READINESS_SQL = f"""
WITH files AS (SELECT path, size_bytes, split(path, '/') AS parts FROM landing_files),
runs AS (SELECT *, list_position(list_transform(parts[1:-2], lambda p: starts_with(p, 'run-')), true) AS depth FROM files),
found AS (SELECT array_to_string(parts[1:depth], '/') || '/' AS run_folder, list(parts[-1]) AS present,
                 coalesce(list(parts[-1]) FILTER (size_bytes > 0), []) AS filled FROM runs WHERE depth > 0 GROUP BY run_folder),
lists AS (SELECT run_folder, list_filter({_EXTRACTS}, lambda e: NOT list_contains(present, e)) AS missing,
          list_filter({_EXTRACTS}, lambda e: list_contains(present, e) AND NOT list_contains(filled, e)) AS empty FROM found)
SELECT run_folder, len(missing) = 0 AND len(empty) = 0 AS ready, missing, empty FROM lists"""
