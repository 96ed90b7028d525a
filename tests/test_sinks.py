"""CSV reading, Parquet sinks, quarantine and catalog registration round trips."""

from collections import Counter

from pyspark.sql import functions as F

from datasieve import contracts as C
from datasieve.plans import storage
from datasieve.sources.csv import read_csv_contract
from datasieve.sources.sinks import read_parquet, register_table, write_parquet
from datasieve.sources.tables import MissingColumnsError, conform

from .helpers import write_csv
from .oracle import rows_of_spark

A = "a" * 32


def test_csv_keeps_text_byte_for_byte(spark, scratch):
    # Made-up review rows with line breaks, quotes, commas, emoji, nulls and "".
    rows = [
        (A, A, "5", None, "linha 1\nlinha 2", "2018-01-01 00:00:00", "2018-01-02 00:00:00"),
        (A, A, "4", "", 'diz "ótimo", né\r\nok 😀', "2018-01-01 00:00:00", None),
        (A, A, " 5", "título", "", "2018-01-01 00:00:00", "2018-01-02 00:00:00"),
    ]
    write_csv(f"{scratch}/a/{C.REVIEWS.file_name()}", C.REVIEWS.columns, rows[:2])
    write_csv(f"{scratch}/b/{C.REVIEWS.file_name()}", C.REVIEWS.columns, rows[2:])
    write_csv(f"{scratch}/c/{C.REVIEWS.file_name()}", C.REVIEWS.columns, [])
    df = read_csv_contract(spark, f"{scratch}/*/{C.REVIEWS.file_name()}", C.REVIEWS)
    assert df.columns == list(C.REVIEWS.columns)
    assert Counter(tuple(r) for r in df.collect()) == Counter(rows)


def test_csv_missing_declared_column_fails(spark, scratch):
    write_csv(f"{scratch}/x.csv", ["order_id", "payment_type"], [(A, "boleto")])
    try:
        read_csv_contract(spark, f"{scratch}/x.csv", C.PAYMENTS)
        raise AssertionError("expected MissingColumnsError")
    except MissingColumnsError as exc:
        assert "payment_value" in exc.missing


def test_conform_passes_undeclared_columns_after_declared(spark):
    df = spark.createDataFrame([("x", A, "SP", "1", "c", "z")],
                               "extra string, customer_id string, customer_state string, "
                               "customer_zip_code_prefix string, customer_city string, "
                               "customer_unique_id string")
    assert conform(df, C.CUSTOMERS).columns == list(C.CUSTOMERS.columns) + ["extra"]


def test_parquet_sink_overwrites(spark, sf001, scratch):
    out = storage.parquet_sink(spark, sf001, f"{scratch}/items")
    raw = spark.read.parquet(f"{sf001}/shop_order_items.parquet")
    assert rows_of_spark(out) == rows_of_spark(raw)
    assert out.schema == raw.schema


def test_partitioned_sink_replaces_whole_dataset(spark, scratch):
    # Made-up points: case variants, padding, an empty and a null state.
    rows = [("01310", "-23.5", "-46.6", "sao paulo", s) for s in ["SP", "sp", " SP", "", None, "SP"]]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in C.GEOLOCATION.columns))
    path = f"{scratch}/geo"
    write_parquet(df.where(F.col("geolocation_state") == "RJ"), path, "geolocation_state")
    write_parquet(spark.createDataFrame([rows[0][:4] + ("RJ",)], df.schema), path,
                  "geolocation_state")
    write_parquet(df, path, "geolocation_state")
    back = read_parquet(spark, path, df.schema, "geolocation_state")
    expected = Counter(r[:4] + (None if r[4] in ("", None) else r[4],) for r in rows)
    assert Counter(tuple(r) for r in back.collect()) == expected
    import os
    dirs = [d for d in os.listdir(path) if d.startswith("geolocation_state=")]
    assert len(dirs) == 4  # SP, sp, ' SP' and the default partition for null and empty


def test_quarantine_law(spark, sf001, scratch):
    q = storage.quarantine_sink(spark, sf001, f"{scratch}/q")
    raw = spark.read.parquet(f"{sf001}/shop_payments.parquet")
    kept = storage.cleaning.clean(raw, C.PAYMENTS)
    assert rows_of_spark(q.drop("_errors")) + rows_of_spark(kept) == rows_of_spark(raw)
    assert q.where(F.size("_errors") == 0).count() == 0


def test_catalog_registration_sees_partitions(spark, sf001, scratch):
    kept = storage.cleaning.clean(spark.read.parquet(f"{sf001}/shop_payments.parquet"), C.PAYMENTS)
    write_parquet(kept, f"{scratch}/pay", "payment_type")
    table = register_table(spark, "test_payments", f"{scratch}/pay", partitioned=True)
    assert spark.sql(f"SELECT count(*) FROM {table}").first()[0] == kept.count()
    n = spark.sql(f"SELECT count(DISTINCT payment_type) FROM {table}").first()[0]
    assert n == kept.select("payment_type").where("payment_type IS NOT NULL").distinct().count()


def test_registration_leaves_other_tables_alone(spark, scratch):
    spark.range(3).write.mode("overwrite").option("path", f"{scratch}/own").saveAsTable("orders")
    spark.range(5).write.parquet(f"{scratch}/published")
    assert spark.table(register_table(spark, "orders", f"{scratch}/published")).count() == 5
    assert spark.table("orders").count() == 3
