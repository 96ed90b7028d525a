"""Keyed jobs stay whole and exact when one key holds a third of all rows.

The rows are made up for the test: 3,000 child rows, 1,000 of them on one
hot key, some with null keys, against a parent table that lacks some keys.
"""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from datasieve import contracts as C
from datasieve.operators import profiling, quality
from datasieve.operators.upsert import latest_per_key
from datasieve.operators.verdicts import value_counts

HOT = "h" * 32


@pytest.fixture(scope="module")
def child_rows():
    rows = [(HOT, str(i % 7)) for i in range(1000)]
    rows += [(f"{i % 500:032d}", str(i % 3)) for i in range(1900)]
    rows += [(None, "x")] * 100
    return rows


@pytest.fixture(scope="module")
def child(spark, child_rows):
    return spark.createDataFrame(child_rows, "order_id string, v string").repartition(6)


@pytest.fixture(scope="module")
def parent(spark):
    keys = [HOT] + [f"{i:032d}" for i in range(0, 500, 2)]
    return spark.createDataFrame([(k,) for k in keys] * 2, "order_id string")


def test_orphans_with_hot_key(child, parent, child_rows):
    got = quality.orphans(child, "c", "order_id", parent, "p", "order_id").first()
    parents = {HOT} | {f"{i:032d}" for i in range(0, 500, 2)}
    orphans = sum(1 for k, _ in child_rows if k is not None and k not in parents)
    assert (got["child_rows"], got["null_keys"], got["orphan_rows"]) == (3000, 100, orphans)


def test_duplicate_keys_with_hot_key(child, child_rows):
    got = {r["key_value"]: (r["occurrences"], r["versions"])
           for r in profiling.duplicate_keys(child, "c", "order_id").collect()}
    occ = Counter(k for k, _ in child_rows if k is not None)
    versions = Counter(k for k, _ in set(child_rows) if k is not None)
    want = {k: (n, versions[k]) for k, n in occ.items() if n > 1}
    assert got == want
    assert got[HOT] == (1000, 7)


def test_latest_per_key_with_hot_key(child, child_rows):
    got = {r["order_id"]: r["v"] for r in
           latest_per_key(child, "order_id", [F.col("v")]).collect()}
    want = {}
    for k, v in child_rows:
        want[k] = max(want.get(k, v), v)
    assert got == want


def test_cascade_counts_with_hot_key(spark, child, child_rows):
    cols = ", ".join(f"{c} string" for c in C.ORDERS.columns)
    ts = "2018-01-02 03:04:05"
    good = (HOT, "c" * 32, "delivered", ts, ts, ts, ts, ts)
    bad = (f"{1:032d}", "c" * 32, "lost", ts, ts, ts, ts, ts)
    orders = spark.createDataFrame([good, good, bad], cols)
    status = quality.key_status(orders, C.ORDERS, "order_id")
    got = quality.cascade_counts(child, "c", status, "order_id").first()
    kept = sum(1 for k, _ in child_rows if k == HOT)
    rejected = sum(1 for k, _ in child_rows if k == f"{1:032d}")
    assert (got["rows_in"], got["kept"], got["dropped_rejected"], got["dropped_missing"]) == \
        (3000, kept, rejected, 3000 - kept - rejected)
    assert quality.cascade_keep(child, status, "order_id").count() == kept


def test_value_counts_with_hot_value(child, child_rows):
    got = {r["value"]: r["rows"] for r in value_counts(child, "c", ["order_id"]).collect()}
    assert got == dict(Counter(k for k, _ in child_rows))
