"""Reading raw extract tables stored as Parquet and conforming them to a contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..contracts import Contract
from ..functions.parsing import quote


class MissingColumnsError(ValueError):
    """A table lacks columns its contract declares."""

    def __init__(self, table: str, missing: list[str]):
        super().__init__(f"{table}: missing declared columns {missing}")
        self.table = table
        self.missing = missing


def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """A table stored as ``<tables_dir>/<table>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, table))


def conform(df: DataFrame, contract: Contract) -> DataFrame:
    """Declared columns first, as text, then any other columns unchanged.

    Raises MissingColumnsError when a declared column is absent, so that a
    table with the wrong layout fails instead of being judged on nulls.
    """
    missing = [c for c in contract.columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(contract.table, missing)
    declared = [f"CAST({quote(c)} AS STRING) AS {quote(c)}" for c in contract.columns]
    others = [quote(c) for c in df.columns if c not in contract.columns]
    return df.selectExpr(*declared, *others)


def read_contract_table(spark: SparkSession, tables_dir: str, contract: Contract) -> DataFrame:
    """The raw table of a contract, conformed to its declared columns."""
    return conform(read_table(spark, tables_dir, contract.table), contract)
