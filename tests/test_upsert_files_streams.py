"""Keyed upsert, storage listing and the streaming jobs on small made-up input."""

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from datasieve import contracts as C
from datasieve.operators.upsert import latest_per_key
from datasieve.plans import storage
from datasieve.sources.inventory import folder_stats, list_objects, relative_listing
from datasieve.sources.sinks import current_rows
from datasieve.streaming import orders as S

from .helpers import write_csv
from .oracle import rows_of_spark

B = "b" * 32


@pytest.fixture()
def target():
    """The name of a table that doesn't exist yet."""
    return f"target_{uuid.uuid4().hex}"


def order(i, status, delivered, ts="2018-01-02 03:04:05"):
    return (f"{i:032d}", B, status, ts, ts, ts, delivered, ts)


def test_latest_per_key_is_order_independent(spark):
    cols = ", ".join(f"{c} string" for c in C.ORDERS.columns)
    rows = [order(1, "shipped", "2018-01-05 00:00:00"), order(1, "delivered", "2018-01-09 00:00:00"),
            order(2, "shipped", "2018-01-05 00:00:00"), order(2, "shipped", "2018-01-05 00:00:00")]
    rank = [F.col(c) for c in storage.ORDER_RANKING]
    a = latest_per_key(spark.createDataFrame(rows, cols), "order_id", rank)
    b = latest_per_key(spark.createDataFrame(rows[::-1], cols), "order_id", rank)
    assert rows_of_spark(a) == rows_of_spark(b)
    assert {r["order_id"][-1]: r["order_status"] for r in a.collect()} == {"1": "delivered", "2": "shipped"}


def test_upsert_into_is_idempotent(spark, target):
    cols = ", ".join(f"{c} string" for c in C.ORDERS.columns)
    df = spark.createDataFrame([order(i, "shipped", "2018-01-05 00:00:00") for i in range(5)], cols)
    df = df.withColumn(C.PURCHASE_MONTH, F.lit("2018-01"))
    later = spark.createDataFrame([order(1, "delivered", "2018-01-09 00:00:00")], cols) \
        .withColumn(C.PURCHASE_MONTH, F.lit("2018-01"))
    storage.upsert_orders(spark, target, later)
    storage.upsert_orders(spark, target, df)
    once = storage.upsert_orders(spark, target, df.unionByName(later))
    assert once.count() == 5
    assert once.where("order_status = 'delivered'").count() == 1


def test_list_objects_and_folder_stats(spark, scratch):
    write_csv(f"{scratch}/land/a/x.csv", ["a"], [("1",)])
    write_csv(f"{scratch}/land/b/y.csv", ["a"], [("1",), ("2",)])
    listing = list_objects(spark, f"{scratch}/land")
    assert listing.count() == 2
    stats = folder_stats(listing, "file:").first()
    sizes = [os.path.getsize(f"{scratch}/land/a/x.csv"), os.path.getsize(f"{scratch}/land/b/y.csv")]
    assert stats["total_files"] == 2 and stats["total_bytes"] == sum(sizes)
    assert stats["largest_path"].endswith("y.csv")


def test_stream_ingest_resumes_without_duplicates(spark, scratch):
    land, out, cp = f"{scratch}/land", f"{scratch}/out", f"{scratch}/cp"
    good = [order(i, "delivered", "2018-01-05 00:00:00") for i in range(6)]
    write_csv(f"{land}/1/{C.ORDERS.file_name()}", C.ORDERS.columns, good[:3] + [order(9, "lost", "x")])

    def run():
        q = S.start_ingest(S.landing_stream(spark, f"{land}/*/{C.ORDERS.file_name()}"), out, cp)
        q.awaitTermination()

    run()
    write_csv(f"{land}/2/{C.ORDERS.file_name()}", C.ORDERS.columns, good[3:])
    run()
    run()
    back = spark.read.parquet(out)
    assert back.count() == 6
    assert back.select("order_id").distinct().count() == 6


def orders_frame(spark, *rows):
    text = ", ".join(f"{c} string" for c in C.ORDERS.columns)
    return spark.createDataFrame(list(rows), text).withColumn(
        C.PURCHASE_MONTH, F.substring("order_purchase_timestamp", 1, 7))


def test_upsert_keeps_one_version_when_the_purchase_month_changes(spark, target):
    storage.upsert_orders(spark, target, orders_frame(spark, order(1, "shipped", "2018-01-05 00:00:00")))
    moved = order(1, "delivered", "2018-02-09 00:00:00", ts="2018-02-01 00:00:00")
    rows = storage.upsert_orders(spark, target, orders_frame(spark, moved)).collect()
    assert [(r["order_status"], r[C.PURCHASE_MONTH]) for r in rows] == [("delivered", "2018-02")]


def test_upsert_starts_from_an_empty_batch(spark, target):
    one = orders_frame(spark, order(1, "shipped", "2018-01-05 00:00:00"))
    assert storage.upsert_orders(spark, target, one.where("false")).count() == 0
    assert storage.upsert_orders(spark, target, one).count() == 1


def test_a_stopped_write_changes_nothing(spark, target):
    one = orders_frame(spark, order(1, "shipped", "2018-01-05 00:00:00"))
    storage.upsert_orders(spark, target, one)
    fails = F.raise_error(F.lit("stopped"))
    with pytest.raises(Exception, match="stopped"):
        storage.upsert_orders(spark, target, one.withColumn("order_status", fails))
    assert storage.read_orders_target(spark, target).count() == 1
    assert storage.upsert_orders(spark, target, one).count() == 1


def test_listing_overlooks_nothing(spark, scratch):
    for name in ("a.csv", "_retry/b.csv", ".hidden/c (1).csv", "_d.csv"):
        os.makedirs(os.path.dirname(f"{scratch}/in/{name}"), exist_ok=True)
        with open(f"{scratch}/in/{name}", "w") as f:
            f.write("x" * (name != "a.csv"))
    found = {r["path"].split("/in/")[1]: r["size_bytes"] for r in list_objects(spark, f"{scratch}/in").collect()}
    assert found == {"a.csv": 0, "_retry/b.csv": 1, ".hidden/c (1).csv": 1, "_d.csv": 1}
    os.makedirs(f"{scratch}/in/a/b/c/d/none")
    with open(f"{scratch}/in/a/b/c/d/%20 é.csv", "w") as f:
        f.write("xy")
    for folder in (f"{scratch}/in", f"file://{scratch}/in/"):
        assert {tuple(r) for r in relative_listing(spark, folder).collect()} == {*found.items(), ("a/b/c/d/%20 é.csv", 2)}


def test_daily_counts_follow_the_written_day(spark, scratch, target):
    write_csv(f"{scratch}/land/1/{C.ORDERS.file_name()}", C.ORDERS.columns,
              [order(i, "delivered", "2018-07-09 00:00:00", ts=f"2018-07-02 {h}:00:00")
               for i, h in enumerate(("00", "10", "23"))])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        daily = S.daily_counts(S.landing_stream(spark, f"{scratch}/land/*/{C.ORDERS.file_name()}"))
        S.start_daily_counts(daily, target, f"{scratch}/cp").awaitTermination()
        rows = current_rows(spark, target, daily.schema).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [(str(r["day"]), r["orders"]) for r in rows] == [("2018-07-02", 3)]


def test_one_impossible_date_closes_no_day_but_late_rows_are_dropped(spark, scratch, target):
    days = [["2018-03-01", "2099-01-01"], ["2018-03-20", "2018-03-02"], ["2018-01-05", "2018-03-21"]]
    for n, written in enumerate(days):
        path = write_csv(f"{scratch}/land/{n}/{C.ORDERS.file_name()}", C.ORDERS.columns,
                         [order(i, "delivered", "2018-07-09 00:00:00", ts=f"{day} 10:00:00") for i, day in enumerate(written)])
        os.utime(path, (1_530_000_000 + n, 1_530_000_000 + n))
    stream = S.landing_stream(spark, f"{scratch}/land/*/{C.ORDERS.file_name()}", max_files_per_trigger=1)
    query = S.start_daily_counts(S.daily_counts(stream), target, f"{scratch}/cp")
    query.awaitTermination()
    found = {str(r["day"]) for r in current_rows(spark, target, None).collect()}
    assert found == {"2018-03-01", "2018-03-20", "2018-03-02", "2018-03-21"}
    assert sum(p["observedMetrics"]["orders"]["dated_after_landing"] for p in map(json.loads, (
        p.json for p in query.recentProgress)) if "orders" in p["observedMetrics"]) == 1
