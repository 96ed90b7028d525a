"""Scalar building blocks: value lists, parsers, rules, sizes and paths."""

from .parsing import is_datetime, month_key, parse_datetime, parse_number
from .rules import (
    CATEGORY, COORDINATE, DATETIME, ID32, MONEY, ORDER_STATUS, PAYMENT_TYPE, POSITIVE_INT,
    RULES, SCORE, STATE, ZIP, Rule, in_range,
)

__all__ = [
    "CATEGORY", "COORDINATE", "DATETIME", "ID32", "MONEY", "ORDER_STATUS", "PAYMENT_TYPE",
    "POSITIVE_INT", "RULES", "SCORE", "STATE", "ZIP", "Rule", "in_range", "is_datetime",
    "month_key", "parse_datetime", "parse_number",
]
