"""Laws of cleaning on the raw tables, including the odd copy with nulls and repeats."""

import pytest
from pyspark.sql import functions as F

from datasieve import contracts as C
from datasieve.operators import cleaning
from datasieve.sources.tables import read_contract_table

from .oracle import rows_of_spark


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("contract", C.CONTRACTS, ids=[c.name for c in C.CONTRACTS])
def test_kept_plus_rejected_is_input(spark, tables, contract):
    raw = read_contract_table(spark, tables, contract)
    kept = cleaning.clean(raw, contract).select(*contract.columns)
    rejected = cleaning.rejects(raw, contract).drop("_errors")
    assert rows_of_spark(kept) + rows_of_spark(rejected) == rows_of_spark(raw)
    assert not (rows_of_spark(kept) & rows_of_spark(rejected))


@pytest.mark.parametrize("contract", C.CONTRACTS, ids=[c.name for c in C.CONTRACTS])
def test_cleaning_is_idempotent(spark, tables, contract):
    once = cleaning.clean(read_contract_table(spark, tables, contract), contract)
    twice = cleaning.clean(once.select(*contract.columns), contract)
    assert once.count() == twice.count()


@pytest.mark.parametrize("contract", [C.ORDERS, C.PAYMENTS, C.PRODUCTS],
                         ids=["orders", "payments", "products"])
def test_filter_equals_reject_set_composition(spark, tables, contract):
    """Row ids, union of each rule's invalid rows, one reject per id, anti-join."""
    raw = cleaning.with_row_id(read_contract_table(spark, tables, contract))
    invalid = []
    for chk in contract.checks:
        _, bad = cleaning.split(raw, chk.column, chk.rule)
        invalid.append(bad)
    rejected = cleaning.dedup_by_key(cleaning.union_all(invalid, raw), "row_id")
    composed = cleaning.remove_rejects(raw, rejected, "row_id").drop("row_id")
    direct = cleaning.clean(raw.drop("row_id"), contract).select(*contract.columns)
    assert rows_of_spark(composed) == rows_of_spark(direct)


def test_row_ids_are_unique(spark, tables):
    df = cleaning.with_row_id(read_contract_table(spark, tables, C.ORDER_ITEMS))
    assert df.select("row_id").distinct().count() == df.count()
    assert df.where(F.col("row_id").isNull()).count() == 0


def test_rejects_union_counts_failures(spark, tables):
    raw = read_contract_table(spark, tables, C.ORDERS)
    per_rule = cleaning.rejects_union(raw, C.ORDERS).count()
    dedup = cleaning.rejects_dedup(raw, C.ORDERS)
    assert per_rule == dedup.agg(F.sum("n_failed")).first()[0]
    assert dedup.count() + cleaning.clean(raw, C.ORDERS).count() == raw.count()


def test_rejects_union_empty_keeps_columns(spark):
    df = spark.createDataFrame([], ", ".join(f"{c} string" for c in C.ORDERS.columns))
    out = cleaning.rejects_union(df, C.ORDERS)
    assert out.count() == 0
    assert out.columns == list(C.ORDERS.columns) + ["failed_column", "rule"]
