"""Parquet sinks, read-back, quarantine and catalog registration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..contracts import Contract
from ..functions.parsing import sql_string
from ..operators.cleaning import rejects
from ..session import work_dir

_TYPES = {"string": T.StringType(), "double": T.DoubleType(), "bigint": T.LongType(),
          "timestamp_ntz": T.TimestampNTZType()}


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None,
                  compression: str = "snappy") -> None:
    """Replace whatever ``path`` held with ``df`` as Parquet.

    With ``partition_by``, one directory per value and the whole dataset is
    replaced (static overwrite), partitions the new data lacks included. Rows
    are rebalanced on the partition column first: adaptive execution splits a
    value that holds a large share of rows into several tasks instead of one,
    while each task still writes few partition directories.
    """
    out = df
    writer_opts = {"compression": compression}
    if partition_by:
        out = df.hint("rebalance", partition_by)
        writer_opts["partitionOverwriteMode"] = "static"
    writer = out.write.mode("overwrite").options(**writer_opts)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def published_schema(contract: Contract) -> T.StructType:
    """The published schema: declared types applied, other columns as text."""
    return T.StructType([
        T.StructField(c, _TYPES[contract.types.get(c, "string")], True)
        for c in contract.output_columns()
    ])


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 partition_by: str | None = None) -> DataFrame:
    """A Parquet dataset read back, with column order from ``schema``.

    Partition columns are discovered from directory names; with a schema they
    keep its type (text) instead of an inferred one, and a null or empty value
    reads as null.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if schema is not None:
        df = df.select(*[F.col(f.name) for f in schema.fields])
    return df


def read_published(spark: SparkSession, path: str, contract: Contract) -> DataFrame:
    return read_parquet(spark, path, published_schema(contract), contract.partition_by)


def write_quarantine(raw: DataFrame, contract: Contract, path: str,
                     errors_column: str = "_errors", with_lost_values: bool = False) -> None:
    """Write the rejected rows, raw, with the sorted names of failing columns.

    ``with_lost_values`` adds the kept rows with values that publishing turns into nulls, and names those columns.
    """
    rows = rejects(raw, contract, errors_column)
    if with_lost_values:
        lost = F.array_compact(F.array(*[F.when(F.expr(test), F.lit(c)) for c, test in contract.lost_sql().items()]))
        errors = F.array_sort(F.array_union(contract.failed_columns(), lost.cast("array<string>")))
        rows = raw.withColumn(errors_column, errors).where(F.size(errors_column) > 0)
    write_parquet(rows, path)


#: The catalog database that holds registered datasets and nothing else.
DATABASE = "datasieve"


def register_table(spark: SparkSession, name: str, path: str,
                   partitioned: bool = False) -> str:
    """Register a Parquet dataset as an external catalog table; returns its full name.

    Tables live in a database of their own, so no table of the user's is ever
    replaced. Partitions of a partitioned table are discovered into the
    catalog, else the table would read as empty.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{DATABASE}`")
    table = f"`{DATABASE}`.`{name}`"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=path, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(table)
    return table


def current_rows(spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
    """The rows of a replaceable table; none before it is first written."""
    table = f"`{DATABASE}`.`{name}`"
    return spark.table(table) if spark.catalog.tableExists(table) else spark.createDataFrame([], schema)


def replace_rows(spark: SparkSession, name: str, rows: DataFrame, path: str | None = None) -> None:
    """Write ``rows`` to a new folder, then point the catalog table ``name`` at it.

    Readers see the old rows until the new ones are complete, and a write that
    is stopped part way changes nothing, so ``rows`` may be derived from the
    table itself. Old folders stay until you delete them. The table lives as
    long as the session's catalog: on a cluster, use a persistent one.
    """
    path = path or work_dir(spark, name)
    rows.write.parquet(path)
    table = f"`{DATABASE}`.`{name}`"
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION {sql_string(path)}")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{DATABASE}`")
        spark.catalog.createTable(table, path=path, source="parquet", schema=rows.schema)


def table_location(spark: SparkSession, name: str) -> str:
    """The folder that holds a replaceable table's current rows."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED `{DATABASE}`.`{name}`")
    return described.where("col_name = 'Location'").first()["data_type"]
