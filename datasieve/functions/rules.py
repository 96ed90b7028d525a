"""Column rules: named, null-aware predicates over raw text columns.

A rule turns a raw column into a boolean that is never null, so that rules
can be ANDed into one keep condition and negated into a reject condition
without three-valued surprises. A rule with ``skip_null`` lets a null value
pass (it is counted as skipped in reports); any other rule fails a null.

Rules are written as Spark SQL text over a column reference. A table's keep
condition is then one expression built in one call, and Catalyst sees the
same tree it would from the Column API.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parsing import datetime_sql, number_sql, quote, sql_string
from .values import ORDER_STATUSES, PAYMENT_TYPES, PRODUCT_CATEGORIES, STATES

ID32_PATTERN = r"\A[a-zA-Z0-9]{32}\z"
ZIP_PATTERN = r"\A[0-9]{5}\z"


@dataclass(frozen=True)
class Rule:
    """A named test of one raw value.

    ``test`` maps a SQL column reference to a SQL boolean that is non-null for
    every non-null value of the column.
    """

    name: str
    test: Callable[[str], str]
    skip_null: bool = False

    def passes_sql(self, ref: str) -> str:
        """SQL boolean, never null: does the value pass this rule?"""
        if self.skip_null:
            return f"({ref} IS NULL OR {self.test(ref)})"
        return f"({ref} IS NOT NULL AND {self.test(ref)})"

    def verdict_sql(self, ref: str) -> str:
        """'valid', 'invalid' or, for a skipped null, 'null_skipped'."""
        skip = f"WHEN {ref} IS NULL THEN 'null_skipped' " if self.skip_null else ""
        return f"CASE {skip}WHEN {self.passes_sql(ref)} THEN 'valid' ELSE 'invalid' END"

    def passes(self, column: str) -> Column:
        return F.expr(self.passes_sql(quote(column)))

    def verdict(self, column: str) -> Column:
        return F.expr(self.verdict_sql(quote(column)))


def _number_test(cond: Callable[[str], str]) -> Callable[[str], str]:
    def test(ref: str) -> str:
        x = number_sql(ref)
        return f"({x} IS NOT NULL AND {cond(x)})"

    return test


def pattern_rule(name: str, pattern: str) -> Rule:
    """Valid when the whole text matches a Java regular expression."""
    return Rule(name, lambda ref: f"{ref} RLIKE {sql_string(pattern)}")


def membership_rule(
    name: str, values: Sequence[str], fold: str = "lower", skip_null: bool = False
) -> Rule:
    """Valid when the value, case-folded but not trimmed, is in ``values``."""
    folder = "lower" if fold == "lower" else "upper"
    allowed = ", ".join(sql_string(v) for v in values)
    return Rule(name, lambda ref: f"{folder}({ref}) IN ({allowed})", skip_null)


def money_rule(name: str = "money", minimum_exclusive: float = 0.0) -> Rule:
    """A number above the minimum with at most two decimals.

    The value times 100 is rounded to 5 decimals before the whole-number test,
    a tolerance for binary floating point (19.99 * 100 is not exactly 1999).
    """
    low = repr(float(minimum_exclusive))
    return Rule(name, _number_test(
        lambda x: f"{x} > {low} AND round({x} * 100, 5) % 1 = 0"))


def positive_int_rule(name: str = "positive_int") -> Rule:
    """A number above 0 with no fractional part (3.0 passes)."""
    return Rule(name, _number_test(lambda x: f"{x} > 0 AND {x} % 1 = 0"))


def bounded_rule(name: str, low: float, high: float, whole: bool = False) -> Rule:
    """A number in [low, high], optionally whole."""
    lo, hi = repr(float(low)), repr(float(high))
    if whole:
        return Rule(name, _number_test(lambda x: f"{x} BETWEEN {lo} AND {hi} AND {x} % 1 = 0"))
    return Rule(name, _number_test(lambda x: f"{x} BETWEEN {lo} AND {hi}"))


def datetime_rule(name: str = "datetime") -> Rule:
    """A real calendar date-time written exactly yyyy-MM-dd HH:mm:ss."""
    return Rule(name, datetime_sql)


# The rule presets bound to columns by the table contracts.
ID32 = pattern_rule("id32", ID32_PATTERN)
DATETIME = datetime_rule()
MONEY = money_rule()
POSITIVE_INT = positive_int_rule()
ZIP = pattern_rule("zip", ZIP_PATTERN)
STATE = membership_rule("state", STATES, fold="upper")
COORDINATE = bounded_rule("coordinate", -90.0, 90.0)
CATEGORY = membership_rule("category", PRODUCT_CATEGORIES, skip_null=True)
ORDER_STATUS = membership_rule("order_status", ORDER_STATUSES, skip_null=True)
PAYMENT_TYPE = membership_rule("payment_type", PAYMENT_TYPES, skip_null=True)
SCORE = bounded_rule("score", 0.0, 5.0, whole=True)

RULES = {
    r.name: r
    for r in (ID32, DATETIME, MONEY, POSITIVE_INT, ZIP, STATE, COORDINATE, CATEGORY,
              ORDER_STATUS, PAYMENT_TYPE, SCORE)
}


def in_range(c: Column | str, low, high) -> Column:
    """Inclusive range test on an already typed column; null when c is null."""
    c = F.col(c) if isinstance(c, str) else c
    return c.between(low, high)
