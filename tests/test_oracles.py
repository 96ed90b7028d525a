"""Every job with a SQL statement of its result agrees with DuckDB."""

import pytest

from datasieve.plans import cleaning as CL
from datasieve.plans import files as FL
from datasieve.plans import reports as RP
from datasieve.plans import storage as ST

from .oracle import assert_same, duck_connection

CASES = [
    (CL.clean_customers, CL.CLEAN_CUSTOMERS_SQL),
    (CL.clean_customers_with_zip, CL.CLEAN_CUSTOMERS_WITH_ZIP_SQL),
    (CL.clean_orders, CL.CLEAN_ORDERS_SQL),
    (CL.clean_order_items, CL.CLEAN_ORDER_ITEMS_SQL),
    (CL.clean_payments, CL.CLEAN_PAYMENTS_SQL),
    (CL.clean_reviews, CL.CLEAN_REVIEWS_SQL),
    (CL.clean_products, CL.CLEAN_PRODUCTS_SQL),
    (CL.clean_sellers, CL.CLEAN_SELLERS_SQL),
    (CL.clean_geolocation, CL.CLEAN_GEOLOCATION_SQL),
    (CL.monthly_valid_orders, CL.MONTHLY_VALID_ORDERS_SQL),
    (CL.purchase_month, CL.PURCHASE_MONTH_SQL),
    (CL.rule_id32, CL.RULE_ID32_SQL),
    (CL.rule_datetime, CL.RULE_DATETIME_SQL),
    (CL.rule_money, CL.RULE_MONEY_SQL),
    (CL.rule_positive_int, CL.RULE_POSITIVE_INT_SQL),
    (CL.rule_state, CL.RULE_STATE_SQL),
    (CL.rule_coordinate, CL.RULE_COORDINATE_SQL),
    (CL.rule_category, CL.RULE_CATEGORY_SQL),
    (CL.rule_order_status, CL.RULE_ORDER_STATUS_SQL),
    (CL.rule_payment_type, CL.RULE_PAYMENT_TYPE_SQL),
    (CL.rule_score, CL.RULE_SCORE_SQL),
    (CL.rule_zip, CL.RULE_ZIP_SQL),
    (CL.rule_split, CL.RULE_SPLIT_SQL),
    (CL.rejects_union, CL.REJECTS_UNION_SQL),
    (CL.rejects_dedup, CL.REJECTS_DEDUP_SQL),
    (CL.remove_rejects, CL.REMOVE_REJECTS_SQL),
    (RP.rule_report, RP.RULE_REPORT_SQL),
    (RP.row_accounting, RP.ROW_ACCOUNTING_SQL),
    (RP.quality_gate, RP.QUALITY_GATE_SQL),
    (RP.drop_rate_check, RP.DROP_RATE_CHECK_SQL),
    (RP.null_rate_check, RP.NULL_RATE_CHECK_SQL),
    (RP.duplicate_rate_check, RP.DUPLICATE_RATE_CHECK_SQL),
    (RP.reject_reasons, RP.REJECT_REASONS_SQL),
    (RP.quality_by_month, RP.QUALITY_BY_MONTH_SQL),
    (RP.rule_range, RP.RULE_RANGE_SQL),
    (RP.orphan_check, RP.ORPHAN_CHECK_SQL),
    (RP.cascade_rejects, RP.CASCADE_REJECTS_SQL),
    (RP.column_profile, RP.COLUMN_PROFILE_SQL),
    (RP.duplicate_keys, RP.DUPLICATE_KEYS_SQL),
    (RP.schema_inference, RP.SCHEMA_INFERENCE_SQL),
    (RP.threshold_check, RP.THRESHOLD_CHECK_SQL),
    (RP.validation_result, RP.VALIDATION_RESULT_SQL),
    (ST.parquet_sink, ST.PARQUET_SINK_SQL),
    (ST.parquet_partitioned_sink, ST.PARQUET_PARTITIONED_SINK_SQL),
    (ST.parquet_scan, ST.PARQUET_SCAN_SQL),
    (ST.quarantine_sink, ST.QUARANTINE_SINK_SQL),
    (ST.orders_upsert, ST.ORDERS_UPSERT_SQL),
    (FL.file_list, FL.FILE_LIST_SQL),
    (FL.file_inventory, FL.FILE_INVENTORY_SQL),
    (FL.file_lookup, FL.FILE_LOOKUP_SQL),
    (FL.file_routing, FL.FILE_ROUTING_SQL),
    (FL.folder_stats, FL.FOLDER_STATS_SQL),
    (FL.folder_stats_by_prefix, FL.FOLDER_STATS_BY_PREFIX_SQL),
    (FL.landing_readiness, FL.LANDING_READINESS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), duck_connection(tables), sql)
