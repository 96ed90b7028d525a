"""Table contracts: what each raw extract holds and what makes a row usable.

A contract is an ordinary value. It names the table's declared text columns,
the rule bound to each checked column, the quality threshold, how the table is
published (column types and partition column) and its business key. The eight
marketplace presets are in ``CONTRACTS``; users can build their own for any
table.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .functions import rules as R
from .functions.parsing import parse_datetime, parse_number, quote, sql_string, whole_number, whole_number_sql

PURCHASE_MONTH = "order_purchase_month_and_year"


@dataclass(frozen=True)
class Check:
    """A rule bound to a column."""

    column: str
    rule: R.Rule

    def passes_sql(self) -> str:
        return self.rule.passes_sql(quote(self.column))

    @property
    def failure_key(self) -> str:
        """The name under which failures of this check are counted."""
        return f"{self.column.removesuffix('_prefix')}_invalid"

    def passes(self) -> Column:
        return F.expr(self.passes_sql())


@dataclass(frozen=True)
class Contract:
    name: str                         # short table name, e.g. "payments"
    table: str                        # raw table name, e.g. "shop_payments"
    stem: str                         # file stem, e.g. "order_payments"
    columns: tuple[str, ...]          # declared raw columns, all text
    checks: tuple[Check, ...]
    threshold: float = 80.0           # minimum valid percentage
    partition_by: str | None = None
    types: Mapping[str, str] = field(default_factory=dict)   # published types
    business_key: tuple[str, ...] = ()
    identifiers: tuple[str, ...] = ()  # critical columns for null checks
    multiline: bool = False           # quoted fields may span lines
    derive_month: bool = False        # add the purchase month key

    # -- naming -----------------------------------------------------------
    def file_name(self, prefix: str = "shop") -> str:
        return f"{prefix}_{self.stem}_dataset.csv"

    @property
    def dataset(self) -> str:
        return f"{self.stem}_dataset"

    # -- rules ------------------------------------------------------------
    def keep_sql(self) -> str:
        """The AND of every check as SQL text: true when the row is kept, never null."""
        return " AND ".join(chk.passes_sql() for chk in self.checks) or "true"

    def keep(self) -> Column:
        return F.expr(self.keep_sql())

    def failed_columns_sql(self) -> str:
        """Sorted, distinct names of the columns whose check fails, as SQL text."""
        if not self.checks:
            return "CAST(array() AS array<string>)"
        flags = ", ".join(f"CASE WHEN NOT {chk.passes_sql()} THEN {sql_string(chk.column)} END"
                          for chk in self.checks)
        return f"array_sort(array_distinct(array_compact(array({flags}))))"

    def failed_columns(self) -> Column:
        return F.expr(self.failed_columns_sql())

    def lost_sql(self) -> dict[str, str]:
        """For each column that can lose values, whether a kept row's value is published as null, as SQL text.

        These are whole numbers beyond bigint, and empty text in the partition column.
        """
        lost = {c: f"({quote(c)} IS NOT NULL AND {whole_number_sql(quote(c))} IS NULL)"
                for c, kind in self.types.items() if kind == "bigint"}
        if self.partition_by in self.columns:
            lost[self.partition_by] = f"coalesce({quote(self.partition_by)} = '', false)"
        return lost

    def with_check(self, check: Check, name: str | None = None) -> Contract:
        return replace(self, checks=self.checks + (check,), name=name or self.name)

    # -- shape ------------------------------------------------------------
    def output_columns(self) -> list[str]:
        return list(self.columns) + ([PURCHASE_MONTH] if self.derive_month else [])

    def derive(self, df: DataFrame) -> DataFrame:
        """Add derived columns to kept rows."""
        if self.derive_month:
            # Kept rows hold a valid purchase time, so the key is its yyyy-MM prefix.
            df = df.withColumn(PURCHASE_MONTH, F.substring("order_purchase_timestamp", 1, 7))
        return df

    def typed_columns(self) -> list[Column]:
        """Published column expressions: declared types applied, others as text."""
        out = []
        for name in self.output_columns():
            kind = self.types.get(name)
            c = F.col(name)
            if kind == "double":
                c = parse_number(name)
            elif kind == "bigint":
                c = whole_number(name)
            elif kind == "timestamp_ntz":
                c = parse_datetime(name)
            out.append(c.alias(name))
        return out


def _bind(rule: R.Rule, *columns: str) -> tuple[Check, ...]:
    return tuple(Check(c, rule) for c in columns)


ORDER_TIMESTAMPS = (
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
)
PRODUCT_MEASURES = (
    "product_name_lenght", "product_description_lenght", "product_photos_qty",
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
)

CUSTOMERS = Contract(
    name="customers", table="shop_customers", stem="customers",
    columns=("customer_id", "customer_unique_id", "customer_zip_code_prefix",
             "customer_city", "customer_state"),
    checks=_bind(R.ID32, "customer_id", "customer_unique_id")
    + _bind(R.STATE, "customer_state"),
    threshold=95.0,
    business_key=("customer_id",),
    identifiers=("customer_id", "customer_unique_id"),
)

# The customer contract the customer tests expect: postal codes checked too.
CUSTOMERS_WITH_ZIP = CUSTOMERS.with_check(
    Check("customer_zip_code_prefix", R.ZIP), name="customers_with_zip")

ORDERS = Contract(
    name="orders", table="shop_orders", stem="orders",
    columns=("order_id", "customer_id", "order_status") + ORDER_TIMESTAMPS,
    checks=_bind(R.ID32, "order_id", "customer_id")
    + _bind(R.ORDER_STATUS, "order_status")
    + _bind(R.DATETIME, *ORDER_TIMESTAMPS),
    threshold=95.0,
    partition_by=PURCHASE_MONTH,
    types={c: "timestamp_ntz" for c in ORDER_TIMESTAMPS},
    business_key=("order_id",),
    identifiers=("order_id", "customer_id"),
    derive_month=True,
)

ORDER_ITEMS = Contract(
    name="order_items", table="shop_order_items", stem="order_items",
    columns=("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
             "price", "freight_value"),
    checks=_bind(R.ID32, "order_id", "product_id", "seller_id")
    + _bind(R.DATETIME, "shipping_limit_date")
    + _bind(R.MONEY, "price", "freight_value"),
    threshold=95.0,
    types={"shipping_limit_date": "timestamp_ntz", "price": "double",
           "freight_value": "double"},
    business_key=("order_id", "order_item_id"),
    identifiers=("order_id", "product_id", "seller_id"),
)

PAYMENTS = Contract(
    name="payments", table="shop_payments", stem="order_payments",
    columns=("order_id", "payment_sequential", "payment_type", "payment_installments",
             "payment_value"),
    checks=_bind(R.ID32, "order_id")
    + _bind(R.PAYMENT_TYPE, "payment_type")
    + _bind(R.POSITIVE_INT, "payment_sequential", "payment_installments")
    + _bind(R.MONEY, "payment_value"),
    threshold=95.0,
    partition_by="payment_type",
    types={"payment_sequential": "bigint", "payment_installments": "bigint",
           "payment_value": "double"},
    business_key=("order_id", "payment_sequential"),
    identifiers=("order_id",),
)

REVIEWS = Contract(
    name="reviews", table="shop_reviews", stem="order_reviews",
    columns=("review_id", "order_id", "review_score", "review_comment_title",
             "review_comment_message", "review_creation_date", "review_answer_timestamp"),
    checks=_bind(R.ID32, "review_id", "order_id")
    + _bind(R.SCORE, "review_score")
    + _bind(R.DATETIME, "review_creation_date", "review_answer_timestamp"),
    threshold=85.0,
    types={"review_score": "bigint", "review_creation_date": "timestamp_ntz",
           "review_answer_timestamp": "timestamp_ntz"},
    business_key=("review_id",),
    identifiers=("review_id", "order_id"),
    multiline=True,
)

PRODUCTS = Contract(
    name="products", table="shop_products", stem="products",
    columns=("product_id", "product_category_name") + PRODUCT_MEASURES,
    checks=_bind(R.ID32, "product_id")
    + _bind(R.CATEGORY, "product_category_name")
    + _bind(R.POSITIVE_INT, *PRODUCT_MEASURES),
    threshold=80.0,
    partition_by="product_category_name",
    types={c: "bigint" for c in PRODUCT_MEASURES},
    business_key=("product_id",),
    identifiers=("product_id",),
)

SELLERS = Contract(
    name="sellers", table="shop_sellers", stem="sellers",
    columns=("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    checks=_bind(R.ID32, "seller_id"),
    threshold=95.0,
    partition_by="seller_state",
    business_key=("seller_id",),
    identifiers=("seller_id",),
)

GEOLOCATION = Contract(
    name="geolocation", table="shop_geolocation", stem="geolocation",
    columns=("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
             "geolocation_city", "geolocation_state"),
    checks=_bind(R.COORDINATE, "geolocation_lat", "geolocation_lng")
    + _bind(R.STATE, "geolocation_state"),
    threshold=90.0,
    partition_by="geolocation_state",
    types={"geolocation_lat": "double", "geolocation_lng": "double"},
    business_key=("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
                  "geolocation_city", "geolocation_state"),
)

# The eight marketplace tables, in processing order.
CONTRACTS: tuple[Contract, ...] = (
    CUSTOMERS, ORDERS, ORDER_ITEMS, PAYMENTS, REVIEWS, PRODUCTS, SELLERS, GEOLOCATION,
)
BY_TABLE = {c.table: c for c in CONTRACTS}
BY_NAME = {c.name: c for c in CONTRACTS}


def contract_for(name: str) -> Contract:
    """Look a preset up by short name ("orders") or raw table name ("shop_orders")."""
    if name in BY_NAME:
        return BY_NAME[name]
    if name in BY_TABLE:
        return BY_TABLE[name]
    if name == CUSTOMERS_WITH_ZIP.name:
        return CUSTOMERS_WITH_ZIP
    raise KeyError(f"no contract named {name!r}")
