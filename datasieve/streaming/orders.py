"""Streaming order jobs: ingest, running rule counts, monthly counts, upsert and
watermarked daily counts.

Sources are CSV files landing under a folder, read with the contract's
declared text columns (a streaming source needs its schema up front). Each
job's progress lives in its checkpoint location, so a stopped job resumes
where it left off: the Parquet file sink commits each micro-batch once
through its metadata log, and the foreachBatch sinks write idempotently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .. import contracts as C
from ..contracts import Contract
from ..operators.cleaning import clean
from ..operators.verdicts import _unpivot
from ..sources.csv import NULL_MARKER
from ..sources.sinks import current_rows, read_parquet, replace_rows, write_parquet


def text_schema(contract: Contract) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in contract.columns])


def landing_stream(spark: SparkSession, path: str, contract: Contract = C.ORDERS,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw rows of a contract's CSV files as they land under ``path`` (a glob is allowed), with the time they landed."""
    reader = (spark.readStream.schema(text_schema(contract))
              .option("header", True).option("quote", '"').option("escape", '"')
              .option("nullValue", NULL_MARKER).option("multiLine", contract.multiline)
              .option("enforceSchema", False))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(path).select("*", F.col("_metadata.file_modification_time").alias(LANDED_AT))


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_ingest(stream: DataFrame, output_path: str, checkpoint: str,
                 contract: Contract = C.ORDERS, available_now: bool = True) -> StreamingQuery:
    """Clean each micro-batch and append it to a partitioned Parquet dataset.

    The file sink records every committed batch in ``_spark_metadata``;
    readers of the output see only committed files, and a batch replayed
    after a restart is not written twice.
    """
    kept = clean(stream, contract).select(*contract.output_columns())
    writer = (kept.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if contract.partition_by:
        writer = writer.partitionBy(contract.partition_by)
    return _trigger(writer, available_now).start(output_path)


def _snapshot_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_parquet(batch, path)
    return write


def rule_counts(stream: DataFrame, contract: Contract = C.ORDERS) -> DataFrame:
    """Running total, valid, invalid and skipped counts per checked column."""
    verdicts = stream.select(*[
        chk.rule.verdict(chk.column).alias(chk.column) for chk in contract.checks])
    pairs = _unpivot(verdicts, [chk.column for chk in contract.checks])
    v = F.col("value")
    rules = F.create_map(*[F.lit(x) for chk in contract.checks for x in (chk.column, chk.rule.name)])
    counts = pairs.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(v == "valid").alias("valid"),
        F.count_if(v == "invalid").alias("invalid"),
        F.count_if(v == "null_skipped").alias("null_skipped"),
    )
    share = lambda c: F.coalesce(F.round(F.try_divide(F.col(c) * 100.0, F.col("total")), 2), F.lit(0.0))
    return counts.select("column_name", F.element_at(rules, F.col("column_name")).alias("rule"), "total", "valid",
                         "invalid", "null_skipped", share("valid").alias("valid_pct"),
                         share("invalid").alias("invalid_pct"))


def monthly_counts(stream: DataFrame) -> DataFrame:
    """Running count of valid orders per purchase month."""
    return (clean(stream, C.ORDERS).groupBy(C.PURCHASE_MONTH)
            .agg(F.count(F.lit(1)).alias("orders")))


def start_snapshot(aggregated: DataFrame, snapshot_path: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Keep the full result of a running aggregate as a Parquet snapshot.

    Complete output mode hands every batch the whole (small, keyed) result,
    which replaces the snapshot; a replayed batch rewrites the same content.
    """
    writer = (aggregated.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_snapshot_writer(snapshot_path)))
    return _trigger(writer, available_now).start()


def start_upsert(stream: DataFrame, target: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch of cleaned orders into the target table by order id."""
    from ..plans.storage import upsert_orders

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_orders(batch.sparkSession, target, clean(batch, C.ORDERS).select(*C.ORDERS.output_columns()))

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge_batch)
    return _trigger(writer, available_now).start()


#: The column of ``landing_stream`` that tells when a row's file landed.
LANDED_AT = "_landed_at"


def daily_counts(stream: DataFrame, delay: str = "30 days") -> DataFrame:
    """Valid orders per purchase day, with a watermark on the purchase time.

    A row whose purchase time is older than the watermark (latest purchase
    time seen so far minus ``delay``) when it arrives is dropped, and the state
    of closed days is released, so state stays bounded however long the
    stream runs. An order can't be dated after its file landed: such rows are
    left out, or a single one would close all days up to its own. Each batch's progress counts
    them as ``dated_after_landing`` under the observed metrics ``orders``. Days are those of the written purchase time,
    whatever the session's time zone: the text is read as if it were in UTC.
    """
    kept = clean(stream, C.ORDERS).withColumn(
        "purchase_time", F.to_timestamp(F.concat("order_purchase_timestamp", F.lit("+00:00"))))
    impossible = F.col("purchase_time") > F.col(LANDED_AT)
    return (kept.observe("orders", F.count_if(impossible).alias("dated_after_landing")).where(~impossible)
            .withWatermark("purchase_time", delay)
            .groupBy(F.window("purchase_time", "1 day").alias("day"))
            .agg(F.count(F.lit(1)).alias("orders"))
            .select(F.date_from_unix_date((F.unix_seconds("day.start") / 86400).cast("int")).alias("day"), "orders"))


def start_daily_counts(aggregated: DataFrame, target: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Apply each batch's updated daily counts to a replaceable table.

    Counts of a day only grow, so merging keeps the larger count per day: a
    replayed batch changes nothing.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        current = current_rows(batch.sparkSession, target, batch.schema)
        merged = current.unionByName(batch).groupBy("day").agg(F.max("orders").alias("orders"))
        replace_rows(batch.sparkSession, target, merged)

    writer = (aggregated.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(apply))
    return _trigger(writer, available_now).start()


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return read_parquet(spark, path, schema)
