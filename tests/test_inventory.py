"""Listing operators on a made-up listing with decoys, ties and an empty folder."""

import datetime as dt

from datasieve.sources import inventory

P = "s3://bucket/landing/"
T0 = dt.datetime(2018, 1, 1)


def listing(spark, rows):
    return spark.createDataFrame([(p, s, T0) for p, s in rows],
                                 "path string, size_bytes bigint, modified_at timestamp")


ROWS = [
    (P + "run1/shop_orders_dataset.csv", 2048),
    (P + "run1/b.csv", 2048),               # ties with the orders file; smaller base name
    (P + "run1/_SUCCESS", 0),
    (P + "run1/.hidden.csv", 0),
    (P + "run1/", 0),                        # folder marker
    (P + "run1/retry/shop_orders_dataset.csv", 10),
    (P + "run1/SHOP_ORDERS_DATASET.CSV", 99),
    (P + "run1/x.csv.gz", 5),
    ("s3://bucket/other/y.csv", 1),
]


def test_file_list_suffix_and_markers(spark):
    got = sorted(r[0] for r in inventory.file_list(listing(spark, ROWS), P, ".csv").collect())
    assert got == sorted([P + "run1/shop_orders_dataset.csv", P + "run1/b.csv",
                          P + "run1/.hidden.csv", P + "run1/retry/shop_orders_dataset.csv"])
    everything = inventory.file_list(listing(spark, ROWS), P, "").count()
    assert everything == 7


def test_inventory_columns(spark):
    rows = {r["name"]: r for r in inventory.file_inventory(listing(spark, ROWS), P).collect()}
    r = rows["b.csv"]
    assert (r["key"], r["size_kb"], r["size_formatted"]) == ("landing/run1/b.csv", 2.0, "2.00 KB")
    assert rows[".hidden.csv"]["size_formatted"] == "0 B"


def test_routing_exact_names_and_shared_output(spark):
    got = inventory.file_routing(listing(spark, ROWS), P, "s3://out/").collect()
    routed = {r["path"]: r for r in got if r["routed"]}
    assert set(routed) == {P + "run1/shop_orders_dataset.csv", P + "run1/retry/shop_orders_dataset.csv"}
    outs = {r["output_path"] for r in routed.values()}
    assert outs == {"s3://out/orders_dataset/shop_orders_dataset.parquet"}
    assert all(r["partition_by"] == "order_purchase_month_and_year" for r in routed.values())


def test_folder_stats_ties_and_empty(spark):
    s = inventory.folder_stats(listing(spark, ROWS), P).first()
    assert s["total_files"] == 7
    assert s["largest_path"] == P + "run1/b.csv"
    assert s["smallest_path"] == P + "run1/.hidden.csv"
    empty = inventory.folder_stats(listing(spark, ROWS), "s3://nothing/").first()
    assert (empty["total_files"], empty["total_bytes"], empty["total_formatted"],
            empty["average_size_mb"], empty["largest_path"]) == (0, 0, "0 B", 0.0, None)


def test_folder_stats_by_prefix_direct_children(spark):
    got = {r["folder"]: r["total_files"]
           for r in inventory.folder_stats_by_prefix(listing(spark, ROWS)).collect()}
    assert got == {P + "run1/": 6, P + "run1/retry/": 1, "s3://bucket/other/": 1}


def test_sizes_in_units(spark):
    rows = [(P + f"f{i}", s) for i, s in enumerate([1023, 1024, 1152, 15823456, 3 * 1024 ** 3])]
    got = [r["size_formatted"] for r in
           inventory.file_inventory(listing(spark, rows), P, "").orderBy("size_bytes").collect()]
    assert got == ["1023 B", "1.00 KB", "1.12 KB", "15.09 MB", "3.00 GB"]
