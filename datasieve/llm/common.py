"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir

#: A run of the white space that separates words, and one word, for Java and Python patterns.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
#: Whether Spark removes a query's shuffle files once it ends.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The folders ``stored`` has written within ``only_last_stored``.
_WRITTEN: ContextVar[list[str] | None] = ContextVar("written", default=None)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` mentions it.

    A lambda variable holds the value. A plain column reference inside a lambda
    can be replaced by its whole expression and then runs once per array element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared work folder, and read back.

    Cuts the lineage, survives lost executors, lets later steps read single
    columns, and gives the planner the true size for choosing joins. The shuffle
    files behind it go as soon as it is written, not when memory is next cleaned.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, name)
    before = spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    if (written := _WRITTEN.get()) is not None:
        written.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def only_last_stored(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Gives a function that removes the tables ``stored`` wrote within, but for the last one.

    Call it once the last table holds all that is still needed of the others.
    """
    written: list[str] = []
    token = _WRITTEN.set(written)

    def remove_others() -> None:
        while len(written) > 1:
            path = spark._jvm.org.apache.hadoop.fs.Path(written.pop(0))
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

    try:
        yield remove_others
    finally:
        _WRITTEN.reset(token)


@contextmanager
def batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hands Python workers at most so many rows at a time in the jobs run within; bounds memory where rows are long."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """The whole row of ``df`` in one column ``row``, beside the named working columns.

    Columns of ``df`` then can't clash with working columns, whatever their names.
    """
    return df.select(F.struct("*").alias("row"), *[c.alias(n) for n, c in columns.items()])


def with_results(df: DataFrame, row: str, **columns: Column) -> DataFrame:
    """The packed columns again, followed by results; a result replaces a column of its name."""
    kept = [F.col(row).getField(c).alias(c) for c in df.schema[row].dataType.names
            if c.lower() not in {n.lower() for n in columns}]
    return df.select(*kept, *[c.alias(n) for n, c in columns.items()])


def about(df: DataFrame, rows: int, key: str) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if it has fewer, chosen by the hash of ``key``: the same every time."""
    share = min(1.0, rows / max(df.count(), 1))
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < int(share * (1 << 30)))


class Memory(dict):
    """Results of ``compute`` by argument; starts afresh at ``limit`` entries, which bounds a worker's memory."""

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value
