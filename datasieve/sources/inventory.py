"""Object listings as DataFrames: list, inventory, look up, route and summarise files.

A listing is a DataFrame of (path, size_bytes, modified_at), one row per
stored object. ``list_objects`` builds one from real storage (file
contents are never read); every other operator
works on any listing, so the same code serves an object-store inventory
report loaded as a table.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..contracts import CONTRACTS, Contract
from ..functions.paths import base_name, folder, object_key
from ..functions.sizes import GB, KB, MB, format_size, size_in
from ..session import local_path


#: Levels of folders whose folders are dealt out to the tasks again; below them one task lists each.
SPREAD_LEVELS = 2


def _storage(prefix: str) -> tuple[pafs.FileSystem, str, str]:
    """The file system of a prefix, the prefix as its path, and what stands before such paths in full ones."""
    if (local := local_path(prefix)) is not None:
        return pafs.LocalFileSystem(), local, "file:"
    full = prefix.rstrip("/")
    system, path = pafs.FileSystem.from_uri(re.sub(r"\As3[an]://", "s3://", full))
    return system, path, full.removesuffix(path)


def list_objects(spark: SparkSession, prefix: str, suffix: str = "") -> DataFrame:
    """(path, size_bytes, modified_at) of every file under ``prefix``, at any depth.

    The storage's own listing is read: Spark's file sources would skip empty
    files and everything named with a leading '_' or '.'. Spark tasks do the
    listing, folder by folder, so neither the names nor the waiting pass
    through the driver. File systems are those pyarrow knows (local, s3, gs,
    hdfs), with its way of finding credentials.
    """
    def listed(recursive: bool):
        def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            system, _, lead = _storage(prefix)
            for batch in batches:
                yield batch[~batch["folder"]]
                for path in batch.loc[batch["folder"], "path"]:
                    found = system.get_file_info(pafs.FileSelector(path.removeprefix(lead), recursive=recursive))
                    rows = [(lead + f.path, f.size or 0, f.mtime_ns // 1_000_000, f.type == pafs.FileType.Directory)
                            for f in found]
                    yield pd.DataFrame(rows, columns=["path", "size_bytes", "modified_ms", "folder"])

        return expand

    schema = "path string, size_bytes bigint, modified_ms bigint, folder boolean"
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    _, root, lead = _storage(prefix)
    entries = spark.createDataFrame([(lead + root, 0, 0, True)], schema)
    for _ in range(SPREAD_LEVELS):
        entries = entries.mapInPandas(listed(recursive=False), schema).repartition(tasks, "path")
    files = entries.mapInPandas(listed(recursive=True), schema).where(~F.col("folder"))
    return files.where(F.col("path").endswith(suffix)).select(
        "path", "size_bytes", F.timestamp_millis("modified_ms").alias("modified_at"))


def relative_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder`` with its path from there and its size."""
    _, root, lead = _storage(folder)
    start = F.lit(len((lead + root).rstrip("/")) + 2)
    return list_objects(spark, folder).select(F.substr("path", start).alias("path"), "size_bytes")


def landing_readiness(listing: DataFrame, contracts: Iterable[Contract] = CONTRACTS, dataset_prefix: str = "shop",
                      marker: str = "run-") -> DataFrame:
    """Which run folders hold every contract's extract, and what the others lack.

    A run folder is the path up to the first folder whose name starts with
    ``marker``. A file counts for it from any depth. ``missing`` names extracts without a
    file there, ``empty`` those whose files all have no bytes.
    """
    names = sorted(c.file_name(dataset_prefix) for c in contracts)
    run = F.regexp_extract("path", rf"(?s)\A((?:(?!{re.escape(marker)})[^/]*/)*{re.escape(marker)}[^/]*/)", 1)
    name = F.when(base_name(F.col("path")).isin(names), base_name(F.col("path")))
    found = listing.select(run.alias("run_folder"), name.alias("name"), "size_bytes").where("run_folder != ''").groupBy(
        "run_folder").agg(F.collect_set("name").alias("present"),
                          F.collect_set(F.when(F.col("size_bytes") > 0, F.col("name"))).alias("filled"))
    expected = F.array(*map(F.lit, names))
    lists = found.select("run_folder", F.array_except(expected, "present").alias("missing"),
                         F.array_sort(F.array_except("present", "filled")).alias("empty"))
    return lists.select("run_folder", ((F.size("missing") == 0) & (F.size("empty") == 0)).alias("ready"), "missing", "empty")


def select_files(listing: DataFrame, prefix: str, suffix: str = "") -> DataFrame:
    """Objects under a prefix ending with a suffix (case-sensitive), no folder markers."""
    p = F.col("path")
    cond = p.startswith(prefix) & ~p.endswith("/")
    if suffix:
        cond = cond & p.endswith(suffix)
    return listing.where(cond)


def file_list(listing: DataFrame, prefix: str, suffix: str = ".csv") -> DataFrame:
    return select_files(listing, prefix, suffix).select("path")


def file_inventory(listing: DataFrame, prefix: str, suffix: str = ".csv") -> DataFrame:
    """Path, key, name, sizes in several units, readable size and modification time."""
    p, size = F.col("path"), F.col("size_bytes")
    return select_files(listing, prefix, suffix).select(
        p, object_key(p).alias("key"), base_name(p).alias("name"), size,
        size_in(size, KB, 2).alias("size_kb"), size_in(size, MB, 2).alias("size_mb"),
        size_in(size, GB, 4).alias("size_gb"), format_size(size).alias("size_formatted"),
        F.col("modified_at").alias("last_modified"),
    )


def file_lookup(requests: DataFrame, listing: DataFrame) -> DataFrame:
    """Existence, size and modification time for every requested path.

    Paths match byte for byte. A left join on the path: a path requested many
    times is a hot key on the request side only, where adaptive execution
    splits skewed partitions; the listing side has each path once.
    """
    found = listing.select(F.col("path").alias("_path"), "size_bytes", "modified_at")
    # Null paths match nothing; a second key spreads them over the tasks.
    spread = F.when(requests["path"].isNull(), F.pmod(F.xxhash64("request_id"), F.lit(1024))).otherwise(0)
    joined = requests.join(found.withColumn("_spread", F.lit(0).cast("bigint")),
                           (requests["path"] == found["_path"]) & (spread == F.col("_spread")), "left")
    return joined.select(
        "request_id", requests["path"], F.col("_path").isNotNull().alias("exists"),
        "size_bytes", "modified_at")


def contract_map(contracts: Iterable[Contract], value: callable, prefix: str = "shop") -> Column:
    pairs = []
    for con in contracts:
        pairs += [F.lit(con.file_name(prefix)), value(con)]
    return F.create_map(*pairs)


def file_routing(listing: DataFrame, prefix: str, output_prefix: str,
                 contracts: Iterable[Contract] = CONTRACTS, dataset_prefix: str = "shop",
                 suffix: str = ".csv") -> DataFrame:
    """Route listed files by exact base name to their contract and output location.

    The contracts are a literal map in the plan, so routing is a projection:
    no join, no shuffle.
    """
    contracts = list(contracts)
    name = base_name(F.col("path"))

    def lookup(value):
        return F.element_at(contract_map(contracts, value, dataset_prefix), name)

    table = lookup(lambda c: F.lit(c.name))
    stem_dir = lookup(lambda c: F.lit(c.dataset + "/"))
    out = F.concat(F.lit(output_prefix), stem_dir,
                   F.regexp_replace(name, r"\.csv\z", ".parquet"))
    return select_files(listing, prefix, suffix).select(
        "path", name.alias("name"), table.isNotNull().alias("routed"), table.alias("table_name"),
        lookup(lambda c: F.lit(float(c.threshold))).alias("threshold"),
        lookup(lambda c: F.lit(c.partition_by).cast("string")).alias("partition_by"),
        out.alias("output_path"),
    )


def _stats(files: DataFrame, group: list[Column]) -> DataFrame:
    size, path = F.col("size_bytes"), F.col("path")
    name = base_name(path)
    aggs = [
        F.count(F.lit(1)).alias("total_files"),
        F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.min_by(path, F.struct(-size, name, path)).alias("largest_path"),
        F.min_by(path, F.struct(size, name, path)).alias("smallest_path"),
    ]
    grouped = files.groupBy(*group).agg(*aggs) if group else files.agg(*aggs)
    total, n = F.col("total_bytes"), F.col("total_files")
    avg = F.coalesce(F.bround(F.try_divide(total.cast("double"), n.cast("double")) / MB, 2),
                     F.lit(0.0))
    return grouped.select(
        *group, n, total, size_in(total, KB, 2).alias("total_kb"),
        size_in(total, MB, 2).alias("total_mb"), size_in(total, GB, 2).alias("total_gb"),
        format_size(total).alias("total_formatted"), avg.alias("average_size_mb"),
        "largest_path", "smallest_path",
    )


def folder_stats(listing: DataFrame, prefix: str) -> DataFrame:
    """File count, total and mean size, largest and smallest file under a prefix.

    A global aggregate: one row, zeros and null paths when there are no files.
    Ties of size go to the smaller base name, then the smaller path.
    """
    return _stats(select_files(listing, prefix), [])


def folder_stats_by_prefix(listing: DataFrame) -> DataFrame:
    """The folder statistics of every folder's direct files, in one aggregation."""
    files = listing.where(~F.col("path").endswith("/"))
    return _stats(files.withColumn("folder", folder(F.col("path"))), [F.col("folder")])
