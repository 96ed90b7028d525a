"""Readable storage sizes, computed as columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KB = 1024
MB = 1024 ** 2
GB = 1024 ** 3


def size_in(c: Column, unit: int, places: int) -> Column:
    """Bytes in a unit, rounded half-even to ``places`` decimals."""
    return F.bround(c.cast("double") / F.lit(float(unit)), places)


def format_size(c: Column) -> Column:
    """'512 B' below 1 KB, else KB, MB or GB with two decimals ('15.09 MB')."""
    c = c.cast("bigint")

    def unit(div: int, label: str) -> Column:
        return F.format_string(f"%.2f {label}", size_in(c, div, 2))

    return (
        F.when(c < KB, F.concat(c.cast("string"), F.lit(" B")))
        .when(c < MB, unit(KB, "KB"))
        .when(c < GB, unit(MB, "MB"))
        .otherwise(unit(GB, "GB"))
    )
