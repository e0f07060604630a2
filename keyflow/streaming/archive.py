"""Landing all logs in a daily archive, each record once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.plans.retail import mask
from keyflow.sources.logs import LOG_DDL
from keyflow.streaming.arrivals import ArrivalJob, Tables, replay

DAY_MS = 86_400_000
CONTENTS_DDL = "log string, day date, records long, first_seq long, last_seq long"


def archive(rows: DataFrame, state: Tables, after: int) -> tuple[Tables, Tables]:
    """All records by log and UTC day of event time, cards masked.  State: what the archive holds."""
    is_purchase = F.col("log") == "purchase_log"
    kept = (mask(rows).withColumn("credit_card_number", F.when(is_purchase, F.col("credit_card_number")))
            .withColumn("day", F.date_from_unix_date(F.floor(F.unix_millis("ts") / DAY_MS).cast("int"))).drop("side"))
    new = kept.select("log", "day", F.lit(1).cast("long").alias("records"), F.col("seq").alias("first_seq"), F.col("seq").alias("last_seq"))
    contents = (state["contents"].unionByName(new).groupBy("log", "day")
                .agg(F.sum("records").alias("records"), F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq")))
    return {"archive": kept}, {"contents": contents}


ARCHIVE = ArrivalJob(tuple(LOG_DDL), {"contents": CONTENTS_DDL}, archive, in_step=False, partitions={"archive": ["log", "day"]})


def archived(outputs: Tables, name: str) -> DataFrame:
    """The records of log ``name`` as archived."""
    columns = [part.split()[0] for part in LOG_DDL[name].split(", ")]
    return outputs["archive"].where(F.col("log") == name).select(*columns)


def log_archive_stream(spark: SparkSession, root: str) -> DataFrame:
    """Land all logs in the archive and list the records of each log and day."""
    return replay(spark, ARCHIVE, root)[1]["contents"]


# -- reference SQL (DuckDB) ------------------------------------------------------------------

LOG_ARCHIVE_STREAM_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS log, ts::DATE AS day, count(DISTINCT seq) AS records, min(seq) AS first_seq, max(seq) AS last_seq "
    f"FROM {name} GROUP BY ALL" for name in LOG_DDL)
