"""Sketch-based jobs against exact counts, and reports against each other."""

import pytest
from pyspark.sql import functions as F

from datasieve import contracts as C
from datasieve.functions.rules import MONEY
from datasieve.functions.parsing import parse_number
from datasieve.plans import cleaning, reports
from datasieve.sources.tables import read_contract_table

from .oracle import assert_same, duck_connection


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_approx_distinct_within_five_percent(spark, tables):
    got = {(r["table_name"], r["column_name"]): r["approx_distinct"]
           for r in reports.approx_distinct_keys(spark, tables).collect()}
    for con, cols in reports.APPROX_DISTINCT_COLUMNS:
        df = read_contract_table(spark, tables, con)
        for col in cols:
            exact = df.select(col).where(F.col(col).isNotNull()).distinct().count()
            assert abs(got[(con.table, col)] - exact) <= 0.05 * exact


def test_quantiles_within_rank_tolerance(spark, tables):
    rows = reports.approx_value_quantiles(spark, tables).collect()
    for con, col in reports.MONEY_COLUMNS:
        df = read_contract_table(spark, tables, con)
        values = sorted(r[0] for r in df.where(MONEY.passes(col))
                        .select(parse_number(col)).collect())
        n = len(values)
        for r in [r for r in rows if r["table_name"] == con.table and r["column_name"] == col]:
            positions = [i for i, v in enumerate(values) if v == r["value"]]
            assert positions, r
            lo, hi = (r["q"] - 0.01) * n, (r["q"] + 0.01) * n
            assert any(lo - 1 <= i <= hi for i in positions), (r, n)


def test_top_invalid_values_match_sql(spark, tables):
    assert_same(reports.top_invalid_values(spark, tables), duck_connection(tables),
                reports.TOP_INVALID_VALUES_SQL)


def test_validation_result_agrees_with_accounting(spark, tables):
    acc = {r["table_name"]: r for r in reports.row_accounting(spark, tables).collect()}
    rep = {r["table_name"]: r for r in reports.rule_report(spark, tables).collect()}
    del rep
    for r in reports.validation_result(spark, tables).collect():
        a = acc[r["table_name"]]
        kept = a["rows_out"]
        if r["table_name"] == C.CUSTOMERS.table:  # validated with their postal codes, too
            kept = cleaning.clean_customers_with_zip(spark, tables).count()
        assert (r["valid_rows"], r["invalid_rows"]) == (kept, a["rows_in"] - kept)
        assert all(v >= 0 for v in r["validation_details"].values())


def test_threshold_check_flags_follow_bounds(spark, tables):
    for r in reports.threshold_check(spark, tables).collect():
        if r["kind"] == "floor":
            assert r["passed"] == (r["value"] >= r["limit"])
        else:
            assert r["passed"] == (r["value"] <= r["limit"])


def test_reject_reasons_sum_to_dropped(spark, tables):
    acc = {r["table_name"]: r["rows_dropped"] for r in reports.row_accounting(spark, tables).collect()}
    sums = {}
    for r in reports.reject_reasons(spark, tables).collect():
        sums[r["table_name"]] = sums.get(r["table_name"], 0) + r["rows"]
    assert {t: sums.get(t, 0) for t in acc} == acc


def test_quality_by_month_law(spark, tables):
    kept = sum(r["kept"] for r in reports.quality_by_month(spark, tables).collect())
    assert kept == reports.row_accounting(spark, tables).where(
        F.col("table_name") == C.ORDERS.table).first()["rows_out"]
