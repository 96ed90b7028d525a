"""Dashboard tables: agreement with SQL, and laws that hold on made-up orders."""

import math

import pytest
from pyspark.sql import functions as F

from datasieve import contracts as C
from datasieve.plans import marts as M

from .oracle import assert_same, duck_connection

CASES = [
    (M.order_mart, M.ORDER_MART_SQL), (M.monthly_sales, M.MONTHLY_SALES_SQL), (M.seller_scorecard, M.SELLER_SCORECARD_SQL),
    (M.customer_cohorts, M.CUSTOMER_COHORTS_SQL), (M.shipping_lanes, M.SHIPPING_LANES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), duck_connection(tables), sql)


def key(i, kind="a"):
    return f"{kind}{i:031d}"


@pytest.fixture()
def tables(spark, scratch):
    """Two orders: one from two sellers, paid and reviewed twice; one delivered late, without children but an item."""
    t = "2018-01-02 00:00:00"
    rows = [
        (C.ORDERS, [(key(1), key(1, "c"), "delivered", t, t, t, "2018-01-09 08:00:00", "2018-01-09 00:00:00"),
                   (key(2), key(2, "c"), "delivered", t, t, t, "2018-01-12 00:00:00", "2018-01-11 00:00:00")]),
        (C.ORDER_ITEMS, [(key(1), n, key(p, "p"), key(s, "s"), t, price, "1.00") for n, p, s, price in
                        [("1", 1, 1, "10.00"), ("1", 1, 1, "10.00"), ("2", 1, 1, "5.00"), ("3", 2, 2, "7.50")]]
        + [(key(2), "1", key(1, "p"), key(1, "s"), t, "3.00", "1.00")]),
        (C.PAYMENTS, [(key(1), n, "voucher", "1", v) for n, v in (("1", "20.00"), ("2", "5.50"))]),
        (C.REVIEWS, [(key(i, "r"), key(1), s, None, None, t, t) for i, s in ((1, "5"), (2, "2"))]),
        (C.CUSTOMERS, [(key(1, "c"), key(1, "u"), "01000", "x", "SP"), (key(1, "c"), key(1, "u"), "01000", "x", "rj"),
                      (key(2, "c"), key(1, "u"), "02000", "x", "sp")]),
        (C.PRODUCTS, [(key(1, "p"), "Audio", *["1"] * 7), (key(2, "p"), None, *["1"] * 7)]),
        (C.SELLERS, [(key(i, "s"), "03000", "x", "sp") for i in (1, 2)]),
        (C.GEOLOCATION, [("02000", lat, "0", "x", "SP") for lat in ("0", "0.0", "20")] + [("03000", "10", "90", "x", "SP")]),
    ]
    for contract, values in rows:
        spark.createDataFrame(values, ", ".join(f"{c} string" for c in contract.columns)).write.parquet(
            f"{scratch}/{contract.table}.parquet")
    return scratch


def test_children_never_multiply_each_other(spark, tables):
    one, two = sorted(M.order_mart(spark, tables).collect())
    assert (one["items"], one["items_value"], one["freight_value"], one["paid_value"], one["review_score"]) == (3, 22.5, 3, 25.5, 3.5)
    assert (one["delivered_late"], one["customer_unique_id"], one["customer_state"]) == (False, key(1, "u"), None)
    assert (two["items"], two["paid_value"], two["review_score"], two["delivered_late"]) == (1, 0, None, True)


def test_levels_add_up_to_the_total(spark, tables):
    sums = M.monthly_sales(spark, tables).groupBy("level").agg(F.sum("items"), F.sum("revenue"), F.sum("freight")).collect()
    assert {r[0] for r in sums} == {"month_category", "month", "category", "total"}
    assert {tuple(r)[1:] for r in sums} == {(4, 25.5, 4.0)}


def test_an_order_weighs_once_for_each_seller(spark, tables):
    found = {r["seller_id"]: tuple(r)[1:] for r in M.seller_scorecard(spark, tables).collect()}
    assert found == {key(1, "s"): (3, 2, 18.0, 50.0, 3.5), key(2, "s"): (1, 1, 7.5, 0.0, 3.5)}


def test_a_person_with_two_customer_ids_is_one_of_the_cohort(spark, tables):
    assert [tuple(r) for r in M.customer_cohorts(spark, tables).collect()] == [("2018-01", 0, 1, 1, 100.0)]


def test_lanes_leave_out_ambiguous_places(spark, tables):
    lane, = M.shipping_lanes(spark, tables).collect()
    assert (lane["seller_state"], lane["customer_state"], lane["items"], lane["mean_days"]) == ("SP", "SP", 1, 10)
    # From 10 N 90 E to 10 N 0 E, by the law of cosines.
    assert lane["mean_km"] == pytest.approx(6371 * math.acos(math.sin(math.radians(10)) ** 2))
