"""Raw CSV extracts read as text.

No type inference: inference costs an extra pass and makes types depend on
the data (a postal code 01310 would become 1310). Every field is read as a
string and the contract's rules decide what is usable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..contracts import Contract
from .tables import conform

# Spark's CSV reader maps both an unquoted empty field and a quoted "" to null
# by default. With a null marker that cannot occur in text, an unquoted empty
# field still reads as null while "" reads as the empty string.
NULL_MARKER = "\u0000"


def _reader(spark: SparkSession, multiline: bool, encoding: str):
    return (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NULL_MARKER)
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
    )


def read_csv_text(spark: SparkSession, paths: str | Sequence[str], multiline: bool = False,
                  encoding: str = "UTF-8") -> DataFrame:
    """CSV files with a header row, every column as text.

    Fields are quoted with '"' and inner quotes doubled. ``multiline`` lets a
    quoted field span lines; such files cannot be split, so each file is read
    by one task. Column names come from the header of the first file (a
    short read); every file's header is then checked against them while the
    data is read, so a file with other or reordered columns fails the read
    instead of being misparsed.
    """
    target = list(paths) if not isinstance(paths, str) else paths
    names = _reader(spark, multiline, encoding).csv(target).columns
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    return (_reader(spark, multiline, encoding).schema(schema)
            .option("enforceSchema", False).csv(target))


def read_csv_contract(spark: SparkSession, paths: str | Sequence[str], contract: Contract) -> DataFrame:
    """A contract's raw CSV files: declared columns first, then any others."""
    return conform(read_csv_text(spark, paths, multiline=contract.multiline), contract)
