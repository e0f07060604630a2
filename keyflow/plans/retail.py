"""Retail purchase jobs: masking, patterns, rewards, routing, loyalty, JSON.

Card numbers are masked before any output is derived, so no output (and no
intermediate that is written anywhere) holds an unmasked number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.codecs import PURCHASE_FIELDS, decode_purchase, encode_purchase
from keyflow.functions.retail import mask_card, purchase_total, route_department
from keyflow.functions.retail import reward_points as points_of
from keyflow.operators.ordered import Split, running
from keyflow.sources.logs import read_distinct

PURCHASE_COLUMNS = ["seq", "ts", "first_name", "last_name", "customer_id", "credit_card_number",
                    "item_purchased", "department", "quantity", "price", "purchase_date", "zip_code"]
# Unit prices above this are keyed by customer and date.
KEYED_PRICE_ABOVE = 5.0
# Routed departments: route name -> department name.
ROUTES = {"coffee": "COFFEE", "electronics": "ELECT"}


def purchases(spark: SparkSession, root: str, where=None) -> DataFrame:
    """Distinct purchases (optionally only those matching ``where``) with masked card numbers."""
    return mask(read_distinct(spark, root, "purchase_log", where))


def mask(df: DataFrame) -> DataFrame:
    """Replace the card number by its masked form, all other columns unchanged."""
    return df.withColumn("credit_card_number", mask_card(F.col("credit_card_number")))


def patterns(df: DataFrame) -> DataFrame:
    """Purchase pattern: zip code, item, date and amount spent."""
    return df.select("seq", "zip_code", F.col("item_purchased").alias("item"),
                     F.col("purchase_date").alias("date"),
                     purchase_total(F.col("price"), F.col("quantity")).alias("amount"))


def rewards(df: DataFrame) -> DataFrame:
    """One reward record per purchase; total points equal the purchase's points."""
    points = points_of(F.col("price"), F.col("quantity"))
    return df.select("seq", "customer_id",
                     purchase_total(F.col("price"), F.col("quantity")).alias("purchase_total"),
                     points.alias("reward_points"), points.alias("total_points"))


def keyed(df: DataFrame) -> DataFrame:
    """Purchases with unit price above 5.00, keyed by customer and purchase date."""
    return (df.where(F.col("price") > KEYED_PRICE_ABOVE)
            .select("seq", F.col("customer_id").alias("key_customer_id"),
                    F.col("purchase_date").alias("key_purchase_date"),
                    *[c for c in PURCHASE_COLUMNS if c != "seq"]))


def routed(df: DataFrame, ignore_case: bool) -> DataFrame:
    """Coffee and electronics purchases with their route; others dropped."""
    route = route_department(F.col("department"), ROUTES, ignore_case)
    return (df.withColumn("route", route).where(F.col("route").isNotNull())
            .select("route", *PURCHASE_COLUMNS))


def loyalty(df: DataFrame, split: Split | None = None) -> DataFrame:
    """Running reward-point total per customer in arrival order.

    The guest checkout makes a large share of purchases; the ordered scan
    splits such a customer across tasks.
    """
    points = rewards(df.where(F.col("customer_id").isNotNull()))
    totals = running(points, ["customer_id"], [F.col("seq")],
                     aggs={"_total": ("sum", F.col("reward_points").cast("long"))}, split=split)
    return totals.select("seq", "customer_id", "purchase_total", "reward_points",
                         F.col("_total").alias("total_points"))


def encoded(df: DataFrame) -> DataFrame:
    """Masked purchases as JSON documents."""
    return df.select("seq", encode_purchase(F.col("credit_card_number")).alias("json"))


def decoded(df: DataFrame, envelope: DataFrame) -> DataFrame:
    """Typed purchases from JSON documents, joined back to their envelope (seq, ts)."""
    rec = df.select("seq", decode_purchase(F.col("json")).alias("p"))
    cols = [F.col(f"p.{name}").alias(src) for name, src in PURCHASE_FIELDS.items()]
    return rec.join(envelope, "seq").select("seq", "ts", *cols)


# -- jobs ----------------------------------------------------------------------

def retail_fanout(spark: SparkSession, root: str) -> DataFrame:
    """The masked archive: every distinct purchase with its card number masked."""
    return purchases(spark, root).select(*PURCHASE_COLUMNS)


def mask_card_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase's masked card number."""
    return purchases(spark, root).select("seq", "customer_id", "credit_card_number")


def purchase_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Each masked purchase as a purchase pattern."""
    return patterns(purchases(spark, root))


def reward_points(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase's total and reward points."""
    return rewards(purchases(spark, root))


def keyed_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Masked purchases above 5.00 a unit, keyed by customer and purchase date."""
    return keyed(purchases(spark, root, F.col("price") > KEYED_PRICE_ABOVE))


def department_routes(spark: SparkSession, root: str) -> DataFrame:
    """Coffee and electronics purchases, department matched ignoring case."""
    wanted = F.lower(F.col("department")).isin(*[d.lower() for d in ROUTES.values()])
    return routed(purchases(spark, root, wanted), ignore_case=True)


def retail_loyalty(spark: SparkSession, root: str) -> DataFrame:
    """Running reward-point totals per customer."""
    return loyalty(purchases(spark, root, F.col("customer_id").isNotNull()))


def customer_reward_balances(spark: SparkSession, root: str) -> DataFrame:
    """Current reward-point balance and purchase count of every customer."""
    points = rewards(purchases(spark, root, F.col("customer_id").isNotNull()))
    return (points.groupBy("customer_id")
            .agg(F.sum(F.col("reward_points").cast("long")).alias("total_points"),
                 F.count(F.lit(1)).alias("purchases")))


def purchase_json_encode(spark: SparkSession, root: str) -> DataFrame:
    """Masked purchases encoded as JSON with ISO dates."""
    return encoded(purchases(spark, root))


def purchase_json_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Masked purchases encoded to JSON and decoded back to typed rows."""
    masked = purchases(spark, root)
    return decoded(encoded(masked), masked.select("seq", "ts"))


# -- reference SQL (DuckDB) ----------------------------------------------------

_MASKED = ("d AS (SELECT DISTINCT * FROM purchase_log), "
           "m AS (SELECT * REPLACE (CASE WHEN credit_card_number IS NULL "
           "OR len(string_split(regexp_replace(credit_card_number, '-+$', ''), '-')) < 4 THEN 'xxx' "
           "ELSE 'xxxx-xxxx-xxxx-' || string_split(regexp_replace(credit_card_number, '-+$', ''), '-')[4] END "
           "AS credit_card_number) FROM d)")
_COLS = ("seq, ts, first_name, last_name, customer_id, credit_card_number, item_purchased, department, "
         "quantity, price, purchase_date, zip_code")
_POINTS = "CAST(trunc(greatest(least(price * quantity, 2147483647), -2147483648)) AS INTEGER)"

RETAIL_FANOUT_SQL = f"WITH {_MASKED} SELECT {_COLS} FROM m"
MASK_CARD_NUMBERS_SQL = f"WITH {_MASKED} SELECT seq, customer_id, credit_card_number FROM m"
PURCHASE_PATTERNS_SQL = (f"WITH {_MASKED} SELECT seq, zip_code, item_purchased AS item, purchase_date AS date, "
                         "price * quantity AS amount FROM m")
REWARD_POINTS_SQL = (f"WITH {_MASKED} SELECT seq, customer_id, price * quantity AS purchase_total, "
                     f"{_POINTS} AS reward_points, {_POINTS} AS total_points FROM m")
KEYED_PURCHASES_SQL = (f"WITH {_MASKED} SELECT seq, customer_id AS key_customer_id, "
                       "purchase_date AS key_purchase_date, ts, first_name, last_name, customer_id, "
                       "credit_card_number, item_purchased, department, quantity, price, purchase_date, "
                       "zip_code FROM m WHERE price > 5.0")
DEPARTMENT_ROUTES_SQL = (f"WITH {_MASKED}, r AS (SELECT CASE WHEN lower(department) = 'coffee' THEN 'coffee' "
                         "WHEN lower(department) = 'elect' THEN 'electronics' END AS route, * FROM m) "
                         f"SELECT route, {_COLS} FROM r WHERE route IS NOT NULL")
RETAIL_LOYALTY_SQL = (f"WITH {_MASKED} SELECT seq, customer_id, price * quantity AS purchase_total, "
                      f"{_POINTS} AS reward_points, "
                      f"sum({_POINTS}::BIGINT) OVER (PARTITION BY customer_id ORDER BY seq)::BIGINT AS total_points "
                      "FROM m WHERE customer_id IS NOT NULL")
CUSTOMER_REWARD_BALANCES_SQL = (f"WITH {_MASKED} SELECT customer_id, sum({_POINTS}::BIGINT)::BIGINT AS total_points, "
                                "count(*) AS purchases FROM m WHERE customer_id IS NOT NULL GROUP BY customer_id")
PURCHASE_JSON_ROUNDTRIP_SQL = RETAIL_FANOUT_SQL
PURCHASE_JSON_ENCODE_SQL = (
    f"WITH {_MASKED} SELECT seq, json_object('firstName', first_name, 'lastName', last_name, "
    "'customerId', customer_id, 'creditCardNumber', credit_card_number, 'itemPurchased', item_purchased, "
    "'department', department, 'quantity', quantity, 'price', price, "
    "'purchaseDate', strftime(purchase_date AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g+00:00'), 'zipCode', zip_code)::VARCHAR AS json "
    "FROM m")
