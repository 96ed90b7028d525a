"""Parsers for numbers and date-times held as raw text.

Every parser returns null for text it does not accept, never raises, and is
made of built-in expressions only, so it stays inside whole-stage codegen.
Each is available as Spark SQL text over a column reference (``*_sql``),
which lets a contract compile all of its rules into one expression, and as a
Column function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits with an optional point (or a point and digits), and
# an optional exponent; white space around the number is ignored. NaN,
# Infinity, hexadecimal and type-suffixed forms such as 1d are not numbers.
NUMBER_PATTERN = r"\A\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"

# The one date-time layout the rules accept, as text and as a Spark pattern.
DATETIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """A SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number_sql(ref: str) -> str:
    return f"try_cast(regexp_extract({ref}, {sql_string(NUMBER_PATTERN)}, 1) AS DOUBLE)"


def datetime_sql(ref: str) -> str:
    """True for a real calendar date-time written exactly yyyy-MM-dd HH:mm:ss.

    The layout is checked by pattern and the calendar date by a strict parse of
    the date part, so no session time zone is involved. Null gives false.
    """
    return (f"({ref} IS NOT NULL AND {ref} RLIKE {sql_string(DATETIME_PATTERN)} "
            f"AND try_to_date(substring({ref}, 1, 10), 'yyyy-MM-dd') IS NOT NULL)")


def parse_datetime_sql(ref: str) -> str:
    return (f"CASE WHEN {datetime_sql(ref)} THEN "
            f"to_timestamp_ntz({ref}, {sql_string(DATETIME_FORMAT)}) END")


def month_key_sql(ref: str) -> str:
    return f"CASE WHEN {datetime_sql(ref)} THEN substring({ref}, 1, 7) END"


def _ref(c: Column | str) -> str | None:
    return quote(c) if isinstance(c, str) else None


def parse_number(c: Column | str) -> Column:
    """The double value of a decimal number written as text, else null."""
    if isinstance(c, str):
        return F.expr(number_sql(quote(c)))
    return F.regexp_extract(c, NUMBER_PATTERN, 1).try_cast("double")


def whole_number_sql(ref: str) -> str:
    return f"try_cast(try_cast(regexp_extract({ref}, {sql_string(NUMBER_PATTERN)}, 1) AS DECIMAL(38, 10)) AS BIGINT)"


def whole_number(name: str) -> Column:
    """The bigint value of a whole number written as text, exactly; null beyond its range."""
    return F.expr(whole_number_sql(quote(name)))


def is_datetime(c: Column | str) -> Column:
    """True for a real date-time written exactly yyyy-MM-dd HH:mm:ss; null gives false."""
    if isinstance(c, str):
        return F.expr(datetime_sql(quote(c)))
    return (c.isNotNull() & c.rlike(DATETIME_PATTERN)
            & F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd").isNotNull())


def parse_datetime(c: Column | str) -> Column:
    """The wall-clock timestamp_ntz of a valid date-time text, else null."""
    if isinstance(c, str):
        return F.expr(parse_datetime_sql(quote(c)))
    return F.when(is_datetime(c), F.to_timestamp_ntz(c, F.lit(DATETIME_FORMAT)))


def month_key(c: Column | str) -> Column:
    """yyyy-MM of a valid date-time text, else null."""
    if isinstance(c, str):
        return F.expr(month_key_sql(quote(c)))
    return F.when(is_datetime(c), F.substring(c, 1, 7))
