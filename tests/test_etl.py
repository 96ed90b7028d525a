"""The whole run on small made-up extracts: one test per situation of a table."""

import os

import pytest

from datasieve import contracts as C
from datasieve.functions.parsing import whole_number
from datasieve.plans import etl
from datasieve.sources.sinks import read_published

from .helpers import write_csv

A, B = "a" * 32, "b" * 32
TS = "2018-01-02 03:04:05"


def order(i, status="delivered", ts=TS):
    oid = f"{i:032d}"
    return (oid, B, status, ts, TS, TS, TS, TS)


@pytest.fixture()
def landing(scratch):
    """A made-up landing zone covering each situation of a table."""
    root = f"{scratch}/landing"
    # orders: 20 rows, 1 bad -> 95% kept, passes on the threshold
    rows = [order(i) for i in range(19)] + [order(19, ts="2018-02-30 00:00:00")]
    write_csv(f"{root}/run1/{C.ORDERS.file_name()}", C.ORDERS.columns, rows[:10])
    write_csv(f"{root}/run2/{C.ORDERS.file_name()}", C.ORDERS.columns, rows[10:])
    # customers: every row invalid -> all_invalid, not written
    write_csv(f"{root}/run1/{C.CUSTOMERS.file_name()}", C.CUSTOMERS.columns,
              [("bad", B, "01310", "x", "SP")] * 3)
    # sellers: header only -> empty, not written
    write_csv(f"{root}/run1/{C.SELLERS.file_name()}", C.SELLERS.columns, [])
    # payments: a declared column missing -> failed, the run goes on
    write_csv(f"{root}/run1/{C.PAYMENTS.file_name()}", ["order_id", "payment_type"], [(A, "boleto")])
    # products: 10 rows, 3 bad -> 70% < 80%, written anyway
    prods = [(f"{i:032d}", "pcs", "10", "100", "1", "500", "10", "10", "10") for i in range(7)]
    prods += [(f"{i:032d}", "unknown", "10", "100", "1", "500", "10", "10", "10") for i in range(7, 10)]
    write_csv(f"{root}/run1/{C.PRODUCTS.file_name()}", C.PRODUCTS.columns, prods)
    # reviews: a second file with its columns in another order -> failed, not misparsed
    rev = [("r" * 32, "o" * 32, "5", None, None, "2018-01-01 00:00:00", "2018-01-02 00:00:00")]
    write_csv(f"{root}/run1/{C.REVIEWS.file_name()}", C.REVIEWS.columns, rev)
    swapped = list(C.REVIEWS.columns)
    swapped[0], swapped[1] = swapped[1], swapped[0]
    write_csv(f"{root}/run2/{C.REVIEWS.file_name()}", swapped, rev)
    # decoys
    write_csv(f"{root}/run1/SHOP_ORDERS_DATASET.CSV", C.ORDERS.columns, rows)
    write_csv(f"{root}/run1/shop_unknown_dataset.csv", ["a"], [("b",)])
    with open(f"{root}/run1/_SUCCESS", "w"):
        pass
    return root + "/"


def by_name(reports):
    return {r.table_name: r for r in reports}


def test_run_reports_every_situation(spark, landing, scratch):
    out = f"{scratch}/published/"
    reports, found = etl.run_etl(spark, landing, out)
    got = by_name(reports)
    assert found == 9  # .csv files, case-sensitive: the upper-case decoy is not one
    assert (got["orders"].status, got["orders"].gate, got["orders"].rows_out) == ("success", "passed", 19)
    assert (got["customers"].status, got["customers"].gate) == ("failed", "all_invalid")
    assert (got["sellers"].status, got["sellers"].gate) == ("failed", "empty")
    assert got["payments"].status == "failed" and got["payments"].rows_in is None
    assert (got["products"].status, got["products"].gate) == ("success", "below_threshold")
    for name in ("order_items", "geolocation"):
        assert got[name].status == "missing"
    assert got["reviews"].status == "failed" and "header" in got["reviews"].error
    assert os.path.isdir(f"{scratch}/published/orders_dataset/shop_orders_dataset.parquet")
    assert not os.path.exists(f"{scratch}/published/customers_dataset")
    orders = read_published(spark, got["orders"].output_path, C.ORDERS)
    assert orders.count() == 19
    assert dict(orders.dtypes)["order_purchase_timestamp"] == "timestamp_ntz"
    summary = etl.run_summary(etl.report_frame(spark, reports), found, 1.5).first()
    assert (summary["tables_processed"], summary["tables_failed"], summary["rows_out_total"]) == (2, 4, 26)


def test_rerun_replaces_output(spark, landing, scratch):
    out = f"{scratch}/published/"
    first, _ = etl.run_etl(spark, landing, out)
    second, _ = etl.run_etl(spark, landing, out)
    assert [r.row() for r in first] == [r.row() for r in second]
    orders = by_name(second)["orders"]
    assert read_published(spark, orders.output_path, C.ORDERS).count() == 19


def test_quarantine_and_failure_counts(spark, landing, scratch):
    reports, _ = etl.run_etl(spark, landing, f"{scratch}/pub/", quarantine_prefix=f"{scratch}/q/")
    got = by_name(reports)
    assert got["orders"].failures["order_purchase_timestamp"] == 1
    assert got["orders"].nulls == {c: 0 for c in C.ORDERS.columns}
    assert got["products"].failures == {**{c: 0 for c in got["products"].failures},
                                        "product_category_name": 3}
    q = spark.read.parquet(f"{scratch}/q/orders_dataset/")
    assert q.count() == 1 and q.first()["_errors"] == ["order_purchase_timestamp"]
    assert not os.path.exists(f"{scratch}/q/customers_dataset")


def test_empty_and_set_aside_extracts_are_not_overlooked(spark, scratch):
    land = f"{scratch}/landing"
    seller = ("ab" * 16, "13023", "campinas", "SP")
    write_csv(f"{land}/_retry/{C.SELLERS.file_name()}", C.SELLERS.columns, [seller])
    os.makedirs(f"{land}/new")
    open(f"{land}/new/{C.CUSTOMERS.file_name()}", "w").close()
    reports, _ = etl.run_etl(spark, land, f"{scratch}/out", contracts=[C.SELLERS, C.CUSTOMERS, C.ORDERS])
    assert [(r.status, r.gate) for r in reports] == [("success", reports[0].gate), ("failed", "empty"), ("missing", None)]
    assert reports[0].rows_out == 1


def test_whole_numbers_are_published_exactly(spark):
    rows = spark.createDataFrame([("9007199254740993",), ("2.0",), ("1e30",), (" 7 ",)], "n string")
    assert [r[0] for r in rows.select(whole_number("n")).collect()] == [9007199254740993, 2, None, 7]
