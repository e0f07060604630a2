"""How records are delivered: replays and lateness of every log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.ordered import Split, layout_of, running
from keyflow.session import ensure_checkpoint_dir
from keyflow.sources.logs import LOG_DDL, read_log


def lateness(deliveries: DataFrame, split: Split | None = None) -> DataFrame:
    """Replays and exact lateness figures per log, from rows of ``log``, ``seq`` and ``ts``.

    A record's lateness is how far its event time lies behind the largest one
    that had arrived in its log.  The 99th percentile is read off a running
    count over the distinct lateness values, so no task holds a whole log.
    """
    layout = layout_of(deliveries, ["log"], "seq", split)
    records = deliveries.groupBy("log", "seq").agg(F.max("ts").alias("ts"), F.count(F.lit(1)).alias("copies"))
    timed = running(records, ["log"], ["seq"], {"newest": ("max", F.col("ts"))}, layout=layout, carry_from=deliveries)
    late = F.unix_millis("newest") - F.unix_millis("ts")
    # One row for each lateness that occurs; read several times below, so kept instead of going through the logs again.
    ensure_checkpoint_dir(deliveries.sparkSession)
    spread = (timed.groupBy("log", late.alias("late_ms"))
              .agg(F.count(F.lit(1)).alias("n"), (F.sum("copies") - F.count(F.lit(1))).alias("replays")).checkpoint())
    totals = spread.groupBy("log").agg(
        F.sum("n").alias("records"), F.sum("replays").alias("replays"),
        F.sum(F.when(F.col("late_ms") > 0, F.col("n")).otherwise(0)).alias("late_records"),
        F.max("late_ms").alias("max_ms"))
    reached = running(spread, ["log"], ["late_ms"], {"upto": ("sum", F.col("n"))}, split=split)
    return (reached.select("log", "late_ms", "upto").join(F.broadcast(totals), "log")
            .where(F.col("upto") * 100 >= F.col("records") * 99)
            .groupBy("log", "records", "replays", "late_records", "max_ms").agg(F.min("late_ms").alias("p99_ms"))
            .select("log", "records", "replays", "late_records", "p99_ms", "max_ms"))


def log_lateness_report(spark: SparkSession, root: str, split: Split | None = None) -> DataFrame:
    """Per log: records, replays, late records, and the 99th percentile and maximum of lateness."""
    logs = [read_log(spark, root, name).select(F.lit(name).alias("log"), "seq", "ts") for name in LOG_DDL]
    return lateness(reduce(DataFrame.unionByName, logs), split)


# -- reference SQL (DuckDB) ----------------------------------------------------------

LOG_LATENESS_REPORT_SQL = (
    "WITH d AS (" + " UNION ALL ".join(f"SELECT '{name}' AS log, seq, ts FROM {name}" for name in LOG_DDL) + "), "
    "r AS (SELECT log, seq, epoch_ms(any_value(ts)) AS ms, count(*) AS copies FROM d GROUP BY log, seq), "
    "t AS (SELECT *, max(ms) OVER (PARTITION BY log ORDER BY seq) - ms AS late FROM r) "
    "SELECT log, count(*) AS records, (sum(copies) - count(*))::BIGINT AS replays, count(*) FILTER (late > 0) "
    "AS late_records, quantile_disc(late, 0.99) AS p99_ms, max(late) AS max_ms FROM t GROUP BY log")
