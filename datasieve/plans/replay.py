"""Second chances for quarantined rows: judge them again once a rule is corrected.

The quarantine is a replaceable table, and the published dataset is partitioned
by batch. A replay first writes the rows that now pass as a batch named after
the quarantine's current folder, then puts the others in the quarantine's place. Stopped in between and
started again, it replaces that very batch, so no row is lost or doubled.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import contracts as C
from ..contracts import Check, Contract
from ..functions import parsing as numbers
from ..functions.rule_sql import keep_sql, number_sql, rule_sql
from ..functions.rules import MONEY, Rule
from ..session import work_dir
from ..sources.sinks import current_rows, replace_rows, table_location
from ..sources.tables import read_contract_table

BATCH = "_batch"
#: Free shipping is a valid freight, unlike a free item.
FREE_FREIGHT = Rule("freight", lambda ref: f"({MONEY.test(ref)} OR coalesce({numbers.number_sql(ref)} = 0, false))")
ITEMS_WITH_FREE_FREIGHT = replace(C.ORDER_ITEMS, checks=tuple(
    Check(c.column, FREE_FREIGHT) if c.column == "freight_value" else c for c in C.ORDER_ITEMS.checks))


def _raw_schema(contract: Contract) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in contract.columns])


def _publish(rows: DataFrame, path: str, batch: str) -> None:
    """Write rows as one batch of the dataset, in place of what the batch held."""
    rows.withColumn(BATCH, F.lit(batch)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path)


def publish_raw(spark: SparkSession, raw: DataFrame, contract: Contract, path: str, quarantine: str,
                batch: str = "first") -> None:
    """Publish the rows a contract keeps, with their raw values, and quarantine all others."""
    raw = raw.select(*contract.columns)
    _publish(raw.where(contract.keep()), path, batch)
    replace_rows(spark, quarantine, raw.where(~contract.keep()))


def replay_quarantine(spark: SparkSession, contract: Contract, path: str, quarantine: str) -> int:
    """Publish the quarantined rows that pass ``contract`` and leave the others; returns how many passed."""
    held = current_rows(spark, quarantine, _raw_schema(contract))
    passing = held.where(contract.keep())
    count = passing.count()
    if count:
        _publish(passing, path, table_location(spark, quarantine).rsplit("/", 1)[1])
        replace_rows(spark, quarantine, held.where(~contract.keep()))
    return count


def read_published_raw(spark: SparkSession, path: str, contract: Contract) -> DataFrame:
    """The published rows of all batches."""
    return spark.read.schema(_raw_schema(contract)).parquet(path).select(*contract.columns)


def quarantine_replay(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Publish valid order items, then those that pass once free shipping is allowed; read all back."""
    path = output_path or work_dir(spark, "replayed-items")
    quarantine = "quarantine_" + work_dir(spark, "items").rsplit("-", 1)[1]
    publish_raw(spark, read_contract_table(spark, tables_dir, C.ORDER_ITEMS), C.ORDER_ITEMS, path, quarantine)
    while replay_quarantine(spark, ITEMS_WITH_FREE_FREIGHT, path, quarantine):
        pass
    return read_published_raw(spark, path, C.ORDER_ITEMS)


_FREE = f"coalesce({number_sql('freight_value')} = 0, false)"
QUARANTINE_REPLAY_SQL = (
    f"SELECT {', '.join(C.ORDER_ITEMS.columns)} FROM shop_order_items WHERE "
    + keep_sql(C.ORDER_ITEMS).replace(rule_sql("money", "freight_value"), f"({rule_sql('money', 'freight_value')} OR {_FREE})"))
