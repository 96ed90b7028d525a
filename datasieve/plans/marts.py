"""The tables behind the sales dashboards: one row per order, and what is rolled up from orders.

All start from the same rows: the current version of every valid order, and
valid child rows, exact repeats counted once. Child tables are summed by order
before they are joined, so several payments or reviews never multiply item
sums, and a key that holds a large share of rows is reduced in each task first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import contracts as C
from ..functions.parsing import parse_datetime, parse_number
from ..functions.rule_sql import clean_sql, number_sql
from ..operators import cleaning
from ..operators.upsert import latest_per_key
from ..session import work_dir
from ..sources.sinks import read_parquet, write_parquet
from ..sources.tables import read_contract_table
from .storage import ORDER_RANKING, ORDERS_UPSERT_SQL

EARTH_RADIUS_KM = 6371


def _kept(spark: SparkSession, tables_dir: str, contract: C.Contract) -> DataFrame:
    return cleaning.clean(read_contract_table(spark, tables_dir, contract), contract)


def current_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every valid order."""
    return latest_per_key(_kept(spark, tables_dir, C.ORDERS), "order_id", [F.col(c) for c in ORDER_RANKING])


def order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid item rows, exact repeats once, with numbers for price and freight."""
    items = _kept(spark, tables_dir, C.ORDER_ITEMS).distinct()
    return items.withColumns({c: parse_number(c) for c in ("price", "freight_value")})


def review_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean review score of every order that has reviews."""
    reviews = _kept(spark, tables_dir, C.REVIEWS).distinct()
    return reviews.groupBy("order_id").agg(F.avg(parse_number("review_score")).alias("review_score"))


def delivered_late() -> Column:
    """Whether an order came on a later day than estimated; valid times compare as text."""
    day = lambda c: F.substring(c, 1, 10)
    return day("order_delivered_customer_date") > day("order_estimated_delivery_date")


def _agreed(value: Column) -> Column:
    """The value a group's rows agree on; null if they differ, a null among others included."""
    return F.when((F.min(value) == F.max(value)) & (F.count(value) == F.count("*")), F.min(value))


# -- one row per order ------------------------------------------------------------

def orders_with_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current order with its items, payments, review score and customer."""
    items = order_items(spark, tables_dir).groupBy("order_id").agg(
        F.count("*").alias("items"), F.sum("price").alias("items_value"), F.sum("freight_value").alias("freight_value"))
    paid = _kept(spark, tables_dir, C.PAYMENTS).distinct().groupBy("order_id").agg(
        F.sum(parse_number("payment_value")).alias("paid_value"))
    customers = _kept(spark, tables_dir, C.CUSTOMERS).groupBy("customer_id").agg(
        _agreed(F.col("customer_unique_id")).alias("customer_unique_id"),
        _agreed(F.upper("customer_state")).alias("customer_state"))
    joined = (current_orders(spark, tables_dir).join(items, "order_id", "left").join(paid, "order_id", "left")
              .join(review_scores(spark, tables_dir), "order_id", "left").join(customers, "customer_id", "left"))
    none = {"items": F.lit(0), "items_value": F.lit(0.0), "freight_value": F.lit(0.0), "paid_value": F.lit(0.0)}
    return joined.select(
        "order_id", "customer_id", "order_status", *[F.coalesce(c, zero).alias(c) for c, zero in none.items()],
        "review_score", delivered_late().alias("delivered_late"), "customer_unique_id", "customer_state", C.PURCHASE_MONTH)


def order_mart(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the order table by purchase month, and read it back.

    An order without children has zero sums and no score. A customer's person
    and state are null where the customer's rows are missing or disagree.
    """
    orders, path = orders_with_children(spark, tables_dir), output_path or work_dir(spark, "order-mart")
    write_parquet(orders, path, C.PURCHASE_MONTH)
    return read_parquet(spark, path, orders.schema, C.PURCHASE_MONTH)


# -- roll-ups -----------------------------------------------------------------------

def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items, orders, revenue and freight by purchase month and category, with subtotals and the total.

    ``level`` names the columns a row is grouped by; the others are null. Items
    of products without an agreed category form a group of their own. All
    levels come from one pass over the sums of each order and category.
    """
    months = current_orders(spark, tables_dir).select("order_id", F.col(C.PURCHASE_MONTH).alias("month"))
    categories = _kept(spark, tables_dir, C.PRODUCTS).groupBy("product_id").agg(
        _agreed(F.lower("product_category_name")).alias("category"))
    sums = (order_items(spark, tables_dir).groupBy("order_id", "product_id").agg(
        F.count("*").alias("items"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight"))
        .join(months, "order_id").join(categories, "product_id", "left"))
    levels = [["month", "category"], ["month"], ["category"], []]
    names = F.array(*[F.lit(n) for n in ("month_category", "month", "category", "total")])
    grouped = sums.groupingSets([[F.col(c) for c in level] for level in levels], F.col("month"), F.col("category")).agg(
        F.grouping_id("month", "category").alias("level"), F.sum("items").alias("items"),
        F.count_distinct("order_id").alias("orders"), F.sum("price").alias("revenue"), F.sum("freight").alias("freight"))
    return grouped.select(F.get(names, F.col("level").cast("int")).alias("level"), "month", "category", "items", "orders",
                          "revenue", "freight")


def seller_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items, orders, revenue, share of late orders and mean review score of every seller.

    An order counts once for each of its sellers, however many items or reviews it has.
    """
    outcomes = current_orders(spark, tables_dir).select("order_id", delivered_late().alias("late")).join(
        review_scores(spark, tables_dir), "order_id", "left")
    shares = order_items(spark, tables_dir).groupBy("seller_id", "order_id").agg(
        F.count("*").alias("items"), F.sum("price").alias("revenue"))
    return shares.join(outcomes, "order_id").groupBy("seller_id").agg(
        F.sum("items").alias("items"), F.count("*").alias("orders"), F.sum("revenue").alias("revenue"),
        (100.0 * F.count_if("late") / F.count("*")).alias("late_pct"), F.avg("review_score").alias("review_score"))


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many persons of each month of first purchase buy again, by months since.

    A person has many customer ids; all their valid orders count. A month in
    which a person orders counts once.
    """
    orders = _kept(spark, tables_dir, C.ORDERS).select("customer_id", F.col(C.PURCHASE_MONTH).alias("month")).distinct()
    persons = _kept(spark, tables_dir, C.CUSTOMERS).select("customer_id", "customer_unique_id").distinct()
    active = orders.join(persons, "customer_id").groupBy("customer_unique_id").agg(
        F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    number = lambda month: 12 * F.substring(month, 1, 4).cast("int") + F.substring(month, 6, 2).cast("int")
    counts = active.select("cohort_month", F.explode("months").alias("month")).groupBy("cohort_month", "month").agg(
        F.count("*").alias("customers"))
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", (number("month") - number("cohort_month")).alias("months_since"), "customers", "cohort_size",
        (100.0 * F.col("customers") / F.col("cohort_size")).alias("retention_pct"))


# -- distances ------------------------------------------------------------------------

def distance_km(lat: Column, lng: Column, other_lat: Column, other_lng: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    along = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lng, other_lng)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(along, F.lit(1.0))))


def postal_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mean of the different valid points of every postal prefix."""
    points = _kept(spark, tables_dir, C.GEOLOCATION).select(
        F.col("geolocation_zip_code_prefix").alias("prefix"), parse_number("geolocation_lat").alias("lat"),
        parse_number("geolocation_lng").alias("lng")).where("prefix IS NOT NULL").distinct()
    return points.groupBy("prefix").agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))


def places(people: DataFrame, kind: str, centres: DataFrame) -> DataFrame:
    """State and centre of every seller or customer whose rows agree on one complete, known place."""
    return people.groupBy(f"{kind}_id").agg(
        _agreed(F.struct(F.col(f"{kind}_zip_code_prefix").alias("prefix"), F.upper(f"{kind}_state").alias("state"))).alias("place")
    ).select(f"{kind}_id", F.col("place.prefix").alias("prefix"), F.col("place.state").alias(f"{kind}_state")).dropna().join(
        centres, "prefix").select(f"{kind}_id", f"{kind}_state", F.col("lat").alias(f"{kind}_lat"), F.col("lng").alias(f"{kind}_lng"))


def shipping_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean distance and time that items travel from each seller state to each customer state.

    Items whose seller or customer has no place, or more than one, are left out.
    """
    centres = postal_centres(spark, tables_dir)
    days = (F.unix_seconds(parse_datetime("order_delivered_customer_date").cast("timestamp"))
            - F.unix_seconds(parse_datetime("order_purchase_timestamp").cast("timestamp"))) / 86400
    orders = current_orders(spark, tables_dir).select("order_id", "customer_id", days.alias("days"))
    shipped = order_items(spark, tables_dir).groupBy("order_id", "seller_id").agg(F.count("*").alias("items"))
    lanes = (shipped.join(orders, "order_id")
             .join(places(_kept(spark, tables_dir, C.SELLERS), "seller", centres), "seller_id")
             .join(places(_kept(spark, tables_dir, C.CUSTOMERS), "customer", centres), "customer_id"))
    km = distance_km(*[F.col(c) for c in ("seller_lat", "seller_lng", "customer_lat", "customer_lng")])
    mean = lambda value: F.sum(value * F.col("items")) / F.sum("items")
    return lanes.groupBy("seller_state", "customer_state").agg(
        F.sum("items").alias("items"), mean(km).alias("mean_km"), mean(F.col("days")).alias("mean_days"))


# -- the same jobs in SQL, over the raw tables registered as views ---------------------

_ITEMS = (f"SELECT * REPLACE ({number_sql('price')} AS price, {number_sql('freight_value')} AS freight_value) "
          f"FROM (SELECT DISTINCT * FROM ({clean_sql(C.ORDER_ITEMS)}))")
_SCORES = (f"SELECT order_id, avg({number_sql('review_score')}) AS review_score "
           f"FROM (SELECT DISTINCT * FROM ({clean_sql(C.REVIEWS)})) GROUP BY order_id")
_LATE = "substr(order_delivered_customer_date, 1, 10) > substr(order_estimated_delivery_date, 1, 10)"

ORDER_MART_SQL = f"""
WITH items AS (SELECT order_id, count(*) AS items, sum(price) AS items_value, sum(freight_value) AS freight_value
               FROM ({_ITEMS}) GROUP BY order_id),
paid AS (SELECT order_id, sum({number_sql('payment_value')}) AS paid_value
         FROM (SELECT DISTINCT * FROM ({clean_sql(C.PAYMENTS)})) GROUP BY order_id),
people AS (SELECT customer_id, count(DISTINCT customer_unique_id) AS persons, min(customer_unique_id) AS person,
                  count(DISTINCT upper(customer_state)) AS states, min(upper(customer_state)) AS state
           FROM ({clean_sql(C.CUSTOMERS)}) GROUP BY customer_id)
SELECT order_id, customer_id, order_status, coalesce(items, 0) AS items, coalesce(items_value, 0) AS items_value,
       coalesce(freight_value, 0) AS freight_value, coalesce(paid_value, 0) AS paid_value, review_score,
       {_LATE} AS delivered_late, CASE WHEN persons = 1 THEN person END AS customer_unique_id,
       CASE WHEN states = 1 THEN state END AS customer_state, order_purchase_month_and_year
FROM ({ORDERS_UPSERT_SQL}) LEFT JOIN items USING (order_id) LEFT JOIN paid USING (order_id)
LEFT JOIN ({_SCORES}) USING (order_id) LEFT JOIN people USING (customer_id)"""

MONTHLY_SALES_SQL = f"""
WITH categories AS (SELECT product_id, CASE WHEN count(DISTINCT coalesce(lower(product_category_name), '')) = 1
                                            THEN min(lower(product_category_name)) END AS category
                    FROM ({clean_sql(C.PRODUCTS)}) GROUP BY product_id),
sold AS (SELECT order_purchase_month_and_year AS month, category, order_id, price, freight_value
         FROM ({_ITEMS}) JOIN ({ORDERS_UPSERT_SQL}) USING (order_id) LEFT JOIN categories USING (product_id)),
levels AS (SELECT 'month_category' AS level, month, category, order_id, price, freight_value FROM sold
           UNION ALL SELECT 'month', month, NULL, order_id, price, freight_value FROM sold
           UNION ALL SELECT 'category', NULL, category, order_id, price, freight_value FROM sold
           UNION ALL SELECT 'total', NULL, NULL, order_id, price, freight_value FROM sold)
SELECT level, month, category, count(*) AS items, count(DISTINCT order_id) AS orders, sum(price) AS revenue,
       sum(freight_value) AS freight FROM levels GROUP BY level, month, category"""

SELLER_SCORECARD_SQL = f"""
WITH sold AS (SELECT seller_id, order_id, count(*) AS items, sum(price) AS revenue FROM ({_ITEMS}) GROUP BY ALL)
SELECT seller_id, CAST(sum(items) AS BIGINT) AS items, count(*) AS orders, sum(revenue) AS revenue,
       100.0 * count(*) FILTER ({_LATE}) / count(*) AS late_pct, avg(review_score) AS review_score
FROM sold JOIN ({ORDERS_UPSERT_SQL}) USING (order_id) LEFT JOIN ({_SCORES}) USING (order_id) GROUP BY seller_id"""

CUSTOMER_COHORTS_SQL = f"""
WITH active AS (SELECT DISTINCT customer_unique_id AS person, strptime(order_purchase_month_and_year, '%Y-%m') AS month
                FROM ({clean_sql(C.ORDERS)}) JOIN ({clean_sql(C.CUSTOMERS)}) USING (customer_id)),
cohorts AS (SELECT person, min(month) AS first FROM active GROUP BY person),
sizes AS (SELECT first, count(*) AS size FROM cohorts GROUP BY first)
SELECT strftime(first, '%Y-%m') AS cohort_month, CAST(datediff('month', first, month) AS INTEGER) AS months_since,
       count(*) AS customers, any_value(size) AS cohort_size, 100.0 * count(*) / any_value(size) AS retention_pct
FROM active JOIN cohorts USING (person) JOIN sizes USING (first) GROUP BY first, month"""


def _places_sql(contract: C.Contract, kind: str) -> str:
    return (f"SELECT {kind}_id, min({kind}_zip_code_prefix) AS prefix, min(upper({kind}_state)) AS {kind}_state "
            f"FROM ({clean_sql(contract)}) GROUP BY {kind}_id "
            f"HAVING count(DISTINCT ({kind}_zip_code_prefix, upper({kind}_state))) = 1 "
            f"AND count({kind}_zip_code_prefix) = count(*) AND count({kind}_state) = count(*)")


SHIPPING_LANES_SQL = f"""
WITH centres AS (SELECT prefix, avg(lat) AS lat, avg(lng) AS lng FROM (
    SELECT DISTINCT geolocation_zip_code_prefix AS prefix, {number_sql('geolocation_lat')} AS lat,
           {number_sql('geolocation_lng')} AS lng FROM ({clean_sql(C.GEOLOCATION)})) GROUP BY prefix),
sent AS (SELECT seller_state, customer_state, radians(s.lat) AS a, radians(c.lat) AS b, radians(s.lng - c.lng) AS turn,
         epoch(CAST(order_delivered_customer_date AS TIMESTAMP)) - epoch(CAST(order_purchase_timestamp AS TIMESTAMP)) AS seconds
  FROM ({_ITEMS}) JOIN ({ORDERS_UPSERT_SQL}) USING (order_id)
  JOIN ({_places_sql(C.SELLERS, 'seller')}) AS sp USING (seller_id) JOIN centres AS s ON s.prefix = sp.prefix
  JOIN ({_places_sql(C.CUSTOMERS, 'customer')}) AS cp USING (customer_id) JOIN centres AS c ON c.prefix = cp.prefix)
SELECT seller_state, customer_state, count(*) AS items, avg({EARTH_RADIUS_KM} * acos(greatest(-1, least(1,
       sin(a) * sin(b) + cos(a) * cos(b) * cos(turn))))) AS mean_km, avg(seconds / 86400) AS mean_days
FROM sent GROUP BY seller_state, customer_state"""
