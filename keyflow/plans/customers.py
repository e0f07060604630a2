"""Customer analysis over the purchase log: segments for campaigns, and items bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.retail import reward_points
from keyflow.operators.ordered import Split, running
from keyflow.sources.logs import read_distinct, read_log

# Scores run from 1 to this.
SCORES = 5
DAY_SECONDS = 86_400
# Baskets of more items than this are paired by several tasks.
BASKET_ITEMS = 1000


def scores(df: DataFrame, measures: dict[str, Column], split: Split | None = None) -> DataFrame:
    """Add a score from 1 to ``SCORES`` for each measure, by the share of rows that have a smaller value.

    ``measures`` gives whole numbers by the name of their score.  Equal values
    score alike.  Rows aren't ranked one by one: distinct values are counted in
    order, which gives the value from which each score starts, and only these
    few starts are sent to all rows.
    """
    values = (df.select(F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), value.cast("long").alias("value"))
                                            for name, value in measures.items()])).alias("m"))
              .groupBy("m.measure", "m.value").agg(F.count(F.lit(1)).alias("n")))
    counted = running(values, ["measure"], [F.col("value")], {"up_to": ("sum", F.col("n"))}, split=split)
    total = df.select(F.count(F.lit(1))).scalar()
    below = counted.withColumn("total", total).withColumn("score", F.expr(f"cast(1 + {SCORES} * (up_to - n) div total as int)"))
    starts = (below.groupBy("measure", "score").agg(F.min("value").alias("start"))
              .select(F.collect_list(F.struct("measure", "score", "start"))).scalar())

    def score(name: str, value: Column) -> Column:
        reached = F.filter("_starts", lambda s: (s["measure"] == name) & (s["start"] <= value))
        return F.array_max(F.transform(reached, lambda s: s["score"]))

    return (df.withColumn("_starts", starts)
            .select(*df.columns, *[score(name, value).alias(name) for name, value in measures.items()]))


def pairs_in_baskets(items: DataFrame, basket: list[str], item: str, most: int = BASKET_ITEMS) -> DataFrame:
    """Count the baskets that hold both items of each pair, and how much more often than chance that is.

    ``items`` has distinct rows of the ``basket`` columns and ``item``.  A
    basket of more than ``most`` items is cut into parts: each item stands on
    the left in one part and on the right in all, so that every pair meets once
    and no task pairs a large basket alone.
    """
    large = (items.groupBy(*basket).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > most)
             .select(*basket, F.ceil(F.col("size") / most).cast("int").alias("parts")))
    cut = items.join(large, basket, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    left = cut.select(*basket, F.pmod(F.xxhash64(item), "parts").cast("int").alias("part"), F.col(item).alias("item_a"))
    right = cut.select(*basket, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col(item).alias("item_b"))
    both = (left.join(right, [*basket, "part"]).where(F.col("item_a") < F.col("item_b"))
            .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets_both")))
    single = items.groupBy(item).agg(F.count(F.lit(1)).alias("n"))
    baskets = items.select(*basket).distinct().select(F.count(F.lit(1))).scalar()
    return (both.join(single.select(F.col(item).alias("item_a"), F.col("n").alias("baskets_a")), "item_a")
            .join(single.select(F.col(item).alias("item_b"), F.col("n").alias("baskets_b")), "item_b")
            .select("item_a", "item_b", "baskets_both", "baskets_a", "baskets_b",
                    (F.col("baskets_both").cast("double") * baskets / (F.col("baskets_a").cast("double") * F.col("baskets_b")))
                    .alias("lift")))


def customer_segments(spark: SparkSession, root: str, split: Split | None = None) -> DataFrame:
    """Every customer's recency, frequency and reward points, each scored against all customers."""
    bought = read_distinct(spark, root, "purchase_log", F.col("customer_id").isNotNull())
    customers = bought.groupBy("customer_id").agg(
        F.max("ts").alias("last_purchase"), F.count(F.lit(1)).alias("purchases"),
        F.sum(reward_points(F.col("price"), F.col("quantity")).cast("long")).alias("total_points"))
    return scores(customers, {"recency_score": F.unix_micros("last_purchase"), "frequency_score": F.col("purchases"),
                              "points_score": F.col("total_points")}, split)


def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of items that a customer bought on one day (UTC), with their lift over chance.  Returns don't count."""
    complete = (F.col("customer_id").isNotNull() & F.col("purchase_date").isNotNull() & F.col("item_purchased").isNotNull()
                & (F.col("quantity") >= 1))
    day = F.floor(F.unix_seconds("purchase_date") / DAY_SECONDS).alias("day")
    # Copies of a record fall into the same basket, so making items distinct removes them too.
    items = read_log(spark, root, "purchase_log").where(complete).select("customer_id", day, "item_purchased").distinct()
    return pairs_in_baskets(items, ["customer_id", "day"], "item_purchased")


# -- reference SQL (DuckDB) ----------------------------------------------------------------

CUSTOMER_SEGMENTS_SQL = """
WITH c AS (SELECT customer_id, max(ts) AS last_purchase, count(*) AS purchases,
                  sum(CAST(trunc(greatest(least(price * quantity, 2147483647), -2147483648)) AS BIGINT))::BIGINT AS total_points
           FROM (SELECT DISTINCT * FROM purchase_log) WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY total_points) - 1) // count(*) OVER () AS points_score
FROM c"""
ITEMS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT customer_id AS c, epoch_ms(purchase_date) // 86400000 AS day, item_purchased AS item FROM purchase_log
           WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL AND item_purchased IS NOT NULL AND quantity >= 1),
n AS (SELECT item, count(*) AS n FROM i GROUP BY item),
p AS (SELECT a.item AS item_a, b.item AS item_b, count(*) AS baskets_both
      FROM i a JOIN i b ON a.c = b.c AND a.day = b.day AND a.item < b.item GROUP BY ALL)
SELECT item_a, item_b, baskets_both, a.n AS baskets_a, b.n AS baskets_b,
       baskets_both * (SELECT count(*) FROM (SELECT DISTINCT c, day FROM i)) / (a.n * b.n) AS lift
FROM p JOIN n a ON a.item = item_a JOIN n b ON b.item = item_b"""
