"""The live loyalty job: six outputs of masked purchases and running reward totals from one stream."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.ordered import running
from keyflow.plans import retail
from keyflow.streaming.arrivals import ArrivalJob, Tables, replay


def reward(rows: DataFrame, state: Tables, after: int) -> tuple[Tables, Tables]:
    """Patterns, rewards, keyed purchases, coffee, electronics and the archive.  State: each customer's points."""
    masked = retail.mask(rows.select(*retail.PURCHASE_COLUMNS))
    points = retail.rewards(masked.where(F.col("customer_id").isNotNull()))
    # A customer's earlier total stands in front of the new purchases, so a busy customer needs no join.
    total = F.col("total_points").cast("long")
    before = state["totals"].select(F.lit(after).alias("seq"), "customer_id", "total_points")
    totals = running(points.withColumn("total_points", total).unionByName(before, allowMissingColumns=True), ["customer_id"], ["seq"],
                     {"total_points": ("sum", F.col("total_points"))})
    outputs = {"patterns": retail.patterns(masked), "rewards": totals.where(F.col("seq") > after), "purchases": retail.keyed(masked),
               "archive": masked}
    routed = retail.routed(masked, ignore_case=False)
    for route in retail.ROUTES:
        outputs[route] = routed.where(F.col("route") == route).drop("route")
    balances = (before.drop("seq").unionByName(points.select("customer_id", total.alias("total_points")))
                .groupBy("customer_id").agg(F.sum("total_points").alias("total_points")))
    return outputs, {"totals": balances}


LOYALTY = ArrivalJob(("purchase_log",), {"totals": "customer_id string, total_points long"}, reward)


def deliveries(outputs: Tables) -> DataFrame:
    """Every record delivered to the six outputs, with the card number and total that it shows.

    Patterns carry no customer; theirs comes from the archive's record of the same purchase.
    """
    customers = outputs["archive"].select("seq", "customer_id")
    rows = {**outputs, "patterns": outputs["patterns"].select("seq").join(customers, "seq")}
    shown = {"customer_id": "string", "credit_card_number": "string", "total_points": "long"}
    parts = [df.select(F.lit(name).alias("output"), "seq", *[F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c)
                                                             for c, t in shown.items()]) for name, df in rows.items()]
    return reduce(DataFrame.unionByName, parts)


def retail_loyalty_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every record that the live loyalty job delivers to its six outputs."""
    return deliveries(replay(spark, LOYALTY, root)[0])


# -- reference SQL (DuckDB) ----------------------------------------------------------------

RETAIL_LOYALTY_STREAM_SQL = """
WITH p AS (SELECT seq, customer_id, department, price,
                  CASE WHEN len(string_split(regexp_replace(credit_card_number, '-+$', ''), '-')) >= 4
                       THEN 'xxxx-xxxx-xxxx-' || string_split(regexp_replace(credit_card_number, '-+$', ''), '-')[4] ELSE 'xxx' END AS card,
                  trunc(greatest(least(price * quantity, 2147483647), -2147483648))::BIGINT AS points FROM (SELECT DISTINCT * FROM purchase_log))
SELECT 'patterns' AS output, seq, customer_id, NULL AS credit_card_number, NULL::BIGINT AS total_points FROM p
UNION ALL SELECT 'archive', seq, customer_id, card, NULL FROM p
UNION ALL SELECT 'rewards', seq, customer_id, NULL, sum(points) OVER (PARTITION BY customer_id ORDER BY seq)::BIGINT FROM p
          WHERE customer_id IS NOT NULL
UNION ALL SELECT 'purchases', seq, customer_id, card, NULL FROM p WHERE price > 5.0
UNION ALL SELECT 'coffee', seq, customer_id, card, NULL FROM p WHERE department = 'COFFEE'
UNION ALL SELECT 'electronics', seq, customer_id, card, NULL FROM p WHERE department = 'ELECT'"""
