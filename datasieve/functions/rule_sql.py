"""The column rules written in standard SQL (DuckDB dialect).

These are an independent statement of what each rule accepts, used to check
the Spark expressions against a second engine over the same tables. Each
template yields a boolean that is never null; ``{c}`` is the column.
"""

from __future__ import annotations

from ..contracts import Contract
from .values import ORDER_STATUSES, PAYMENT_TYPES, PRODUCT_CATEGORIES, STATES


def _in_list(values) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


# The value of a decimal number written as text (sign, digits, optional point
# and exponent, white space around ignored), else NULL.
NUMBER_SQL = (
    r"TRY_CAST(regexp_extract({c}, '\A\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
    r"(?:[eE][+-]?[0-9]+)?)\s*\z', 1) AS DOUBLE)"
)

DATETIME_SQL = (
    "coalesce(regexp_full_match({c}, "
    "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
    "AND try_strptime(substr({c}, 1, 10), '%Y-%m-%d') IS NOT NULL, false)"
)


def _num(cond: str) -> str:
    return "coalesce(" + cond.replace("{x}", NUMBER_SQL) + ", false)"


RULE_SQL = {
    "id32": "coalesce(regexp_full_match({c}, '[a-zA-Z0-9]{{32}}'), false)",
    "datetime": DATETIME_SQL,
    "money": _num("{x} > 0 AND round({x} * 100, 5) % 1 = 0"),
    "positive_int": _num("{x} > 0 AND {x} % 1 = 0"),
    "zip": "coalesce(regexp_full_match({c}, '[0-9]{{5}}'), false)",
    "state": "coalesce(upper({c}) IN " + _in_list(STATES).replace("{", "{{") + ", false)",
    "coordinate": _num("{x} BETWEEN -90 AND 90"),
    "category": "({c} IS NULL OR lower({c}) IN " + _in_list(PRODUCT_CATEGORIES) + ")",
    "order_status": "({c} IS NULL OR lower({c}) IN " + _in_list(ORDER_STATUSES) + ")",
    "payment_type": "({c} IS NULL OR lower({c}) IN " + _in_list(PAYMENT_TYPES) + ")",
    "score": _num("{x} BETWEEN 0 AND 5 AND {x} % 1 = 0"),
}
SKIP_NULL_RULES = ("category", "order_status", "payment_type")


def rule_sql(rule: str, column: str) -> str:
    """The SQL boolean for one rule on one column."""
    return RULE_SQL[rule].replace("{x}", NUMBER_SQL).format(c=column)


def number_sql(column: str) -> str:
    return NUMBER_SQL.format(c=column)


def datetime_ok_sql(column: str) -> str:
    return DATETIME_SQL.format(c=column)


def keep_sql(contract: Contract) -> str:
    """The SQL keep condition of a contract: the AND of its checks."""
    return " AND ".join(rule_sql(chk.rule.name, chk.column) for chk in contract.checks) or "true"


def verdict_sql(rule: str, column: str) -> str:
    """'valid', 'invalid' or 'null_skipped' for one value."""
    skip = f"WHEN {column} IS NULL THEN 'null_skipped' " if rule in SKIP_NULL_RULES else ""
    return f"CASE {skip}WHEN {rule_sql(rule, column)} THEN 'valid' ELSE 'invalid' END"


def failed_columns_sql(contract: Contract) -> str:
    """Sorted list of the columns whose check fails."""
    items = ", ".join(f"CASE WHEN NOT {rule_sql(chk.rule.name, chk.column)} "
                      f"THEN '{chk.column}' END" for chk in contract.checks)
    return f"list_sort(list_distinct(list_filter([{items}], lambda x: x IS NOT NULL)))"


def clean_sql(contract: Contract, source: str | None = None) -> str:
    """Kept rows of a contract's raw table, with the month key for orders."""
    extra = (", substr(order_purchase_timestamp, 1, 7) AS order_purchase_month_and_year"
             if contract.derive_month else "")
    cols = ", ".join(contract.columns)
    return f"SELECT {cols}{extra} FROM {source or contract.table} WHERE {keep_sql(contract)}"


def value_verdicts_sql(table: str, checks) -> str:
    """Verdict per distinct raw value of each (column, rule) pair of one table."""
    parts = [
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, {col} AS value, "
        f"count(*) AS rows, {verdict_sql(rule, col)} AS verdict FROM {table} GROUP BY {col}"
        for col, rule in checks
    ]
    return " UNION ALL ".join(parts)
