"""The whole run: discover extracts, route them, and ingest every table.

Only file routes (a few rows per extract) and per-table counts reach the
driver; reading, cleaning and writing run on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..contracts import CONTRACTS, Contract
from ..sources.inventory import file_routing, list_objects
from .ingest import REPORT_SCHEMA, TableReport, ingest_table


def route_files(spark: SparkSession, input_prefix: str, output_prefix: str,
                contracts: Sequence[Contract] = CONTRACTS,
                dataset_prefix: str = "shop") -> tuple[int, dict[str, tuple[list[str], str]]]:
    """(files found, {table: (paths, output path)}) for the CSV files under a prefix.

    A table whose files are all empty has no paths.
    """
    listing = list_objects(spark, input_prefix, ".csv").cache()
    routes = file_routing(listing, "", output_prefix, contracts, dataset_prefix)
    found = listing.count()
    by_table: dict[str, tuple[list[str], str]] = {}
    sizes = listing.select("path", "size_bytes")
    routed = routes.where("routed").select("path", "table_name", "output_path").join(sizes, "path")
    for r in routed.collect():
        paths, _ = by_table.setdefault(r["table_name"], ([], r["output_path"]))
        if r["size_bytes"]:
            paths.append(r["path"])
    listing.unpersist()
    return found, by_table


def run_etl(spark: SparkSession, input_prefix: str, output_prefix: str,
            contracts: Sequence[Contract] = CONTRACTS, dataset_prefix: str = "shop",
            on_breach: str = "warn", parallel_tables: int = 4,
            quarantine_prefix: str | None = None) -> tuple[list[TableReport], int]:
    """Ingest every contract table found under ``input_prefix``.

    Files route by exact base name; files of one contract in several folders
    are read together as one table and published once to
    ``<output_prefix><stem>_dataset/<name>.parquet``. A table with no file is
    reported missing; a table that fails (missing columns, no rows, none kept)
    does not stop the others. Storage errors abort the run.

    Up to ``parallel_tables`` tables are submitted at once, so small tables
    do not leave the cluster idle while a large one runs; the report keeps
    contract order. With ``quarantine_prefix``, each published table's
    rejected rows are kept, raw and with their failing columns, under
    ``<quarantine_prefix><stem>_dataset/``.
    """
    if not output_prefix.endswith("/"):
        output_prefix += "/"
    found, routes = route_files(spark, input_prefix, output_prefix, contracts, dataset_prefix)

    def one(con: Contract) -> TableReport:
        if con.name not in routes:
            return TableReport(con.name, "missing")
        # Each table's jobs go to their own pool: with spark.scheduler.mode=FAIR
        # a small table is not queued behind a large one.
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", f"datasieve-{con.name}")
        paths, output_path = routes[con.name]
        if not paths:
            return TableReport(con.name, "failed", 0, 0, 0, 0.0, "empty")
        quarantine = None
        if quarantine_prefix:
            quarantine = quarantine_prefix.rstrip("/") + f"/{con.dataset}/"
        return ingest_table(spark, con, sorted(paths), output_path, on_breach=on_breach,
                            quarantine_path=quarantine)

    pool = ThreadPoolExecutor(max_workers=max(1, parallel_tables))
    futures = [pool.submit(one, con) for con in contracts]
    try:
        reports = [f.result() for f in futures]
    except BaseException:
        # A storage error aborts the run: tables not yet started are not started.
        for f in futures:
            f.cancel()
        raise
    finally:
        pool.shutdown(wait=True)
    return reports, found


def report_frame(spark: SparkSession, reports: Sequence[TableReport]) -> DataFrame:
    """The run report: one row per contract table."""
    return spark.createDataFrame([r.row() for r in reports], REPORT_SCHEMA)


def run_summary(report: DataFrame, files_found: int, elapsed_seconds: float) -> DataFrame:
    """Totals of one run: files found, tables processed, failed and missing,
    rows in and out over successful tables only, and how long it took."""
    ok = F.col("status") == "success"
    return report.agg(
        F.lit(files_found).cast("bigint").alias("files_found"),
        F.count_if(ok).alias("tables_processed"),
        F.count_if(F.col("status") == "failed").alias("tables_failed"),
        F.count_if(F.col("status") == "missing").alias("tables_missing"),
        F.coalesce(F.sum(F.when(ok, F.col("rows_in"))), F.lit(0)).cast("bigint").alias("rows_in_total"),
        F.coalesce(F.sum(F.when(ok, F.col("rows_out"))), F.lit(0)).cast("bigint")
        .alias("rows_out_total"),
        F.lit(float(elapsed_seconds)).alias("elapsed_seconds"),
    )
