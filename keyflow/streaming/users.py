"""Live user jobs: joins of user-info and user-address records as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.text import first_field
from keyflow.operators.changelog import latest_per_key
from keyflow.operators.joins import as_of, checked_broadcast
from keyflow.plans.users import ENRICH_SEPARATOR, JOIN_BOUND_MS, PAIR_SEPARATOR, joined_table_changes
from keyflow.streaming.arrivals import ArrivalJob, Tables, replay
from keyflow.streaming.windows import carried_stream_time, reached_ms

LOGS = ("user_info", "user_address")
# An event further behind the latest event time is dropped.
JOIN_GRACE_MS = 24 * 3_600_000
EVENT_DDL = "side int, seq long, ts timestamp, user_id string, value string"
TABLE_DDL = "key string, seq long, value string"


def live_values(changes: DataFrame) -> DataFrame:
    """The latest row of each key that has a value."""
    return latest_per_key(changes).where(F.col("value").isNotNull())


# -- interval join ---------------------------------------------------------------------

def earlier_partners(new: DataFrame, known: DataFrame) -> DataFrame:
    """Each new event with every partner that came before it, or once without any.

    Partners are an info and an address event of one user at most a minute
    apart.  Both sides meet in time buckets, so a busy user's events only meet
    their neighbours.
    """
    def bucket(ts: str):
        return F.floor(F.unix_millis(ts) / JOIN_BOUND_MS)

    probes = new.withColumn("bucket", F.explode(F.sequence(bucket("ts") - 1, bucket("ts") + 1)))
    partners = known.select(*[F.col(c).alias(f"other_{c}") for c in known.columns], bucket("ts").alias("other_bucket"))
    found = probes.join(
        partners, (F.col("user_id") == F.col("other_user_id")) & (F.col("bucket") == F.col("other_bucket"))
        & (F.col("side") != F.col("other_side")) & (F.struct("other_seq", "other_side") < F.struct("seq", "side"))
        & (F.abs(F.unix_millis("ts") - F.unix_millis("other_ts")) <= JOIN_BOUND_MS), "left")
    partners_found = F.count("other_seq").over(Window.partitionBy("seq", "side"))
    return (found.withColumn("partners", partners_found)
            .where(F.col("other_seq").isNotNull() | ((F.col("partners") == 0) & (F.col("bucket") == bucket("ts")))))


def join_events(rows: DataFrame, state: Tables, after: int) -> tuple[Tables, Tables]:
    """Pairs and so far unmatched events.  State: events that may still find a partner, and the latest event time."""
    events = (rows.where(F.col("value").isNotNull())
              .select("side", "seq", "ts", first_field(F.col("value")).alias("user_id"), "value"))
    clock = state["clock"].unionByName(events.select("ts")).agg(F.max("ts").alias("ts"))
    timed = carried_stream_time(events, reached_ms(state["clock"]))
    new = timed.where(F.unix_millis("ts") >= F.unix_millis("stream_time") - JOIN_GRACE_MS).drop("stream_time")
    known = state["recent"].unionByName(new)

    found = earlier_partners(new, known)
    is_info = F.col("side") == 0

    def pick(info: str, address: str):
        return F.when(is_info, F.col(info)).otherwise(F.col(address))

    joined = found.select(
        pick("seq", "other_seq").alias("left_seq"), pick("other_seq", "seq").alias("right_seq"), "user_id",
        F.concat(F.coalesce(pick("value", "other_value"), F.lit("null")), F.lit(PAIR_SEPARATOR),
                 F.coalesce(pick("other_value", "value"), F.lit("null"))).alias("joined"))
    may_match = F.unix_millis("ts") >= F.lit(reached_ms(clock)).cast("long") - (JOIN_GRACE_MS + JOIN_BOUND_MS)
    return {"joined": joined}, {"recent": known.where(may_match), "clock": clock}


INTERVAL_JOIN = ArrivalJob(LOGS, {"recent": EVENT_DDL, "clock": "ts timestamp"}, join_events)


# -- enrichment --------------------------------------------------------------------------

def enrich_events(rows: DataFrame, state: Tables, after: int) -> tuple[Tables, Tables]:
    """Info events with the address current at their arrival.  State: the address table."""
    keyed = rows.where(F.col("key").isNotNull())
    info = (keyed.where((F.col("side") == 0) & F.col("value").isNotNull())
            .select(F.col("seq").alias("info_seq"), "key", F.col("value").alias("info_value")))
    addresses = state["addresses"].unionByName(keyed.where(F.col("side") == 1).select("key", "seq", "value"))
    found = as_of(info, addresses, F.col("key"), F.col("info_seq"), F.col("key"), F.col("seq"), F.col("seq"), ["value"],
                  keep_unkeyed=False)
    enriched = found.select(
        "info_seq", "key", F.when(F.col("match.value").isNotNull(), F.col("match.version")).alias("address_seq"),
        F.concat("info_value", F.lit(ENRICH_SEPARATOR), F.coalesce("match.value", F.lit("null"))).alias("joined"))
    return {"enriched": enriched}, {"addresses": live_values(addresses)}


ENRICHMENT = ArrivalJob(LOGS, {"addresses": TABLE_DDL}, enrich_events)


# -- lookup in a replicated table ------------------------------------------------------------

def look_up(rows: DataFrame, state: Tables, after: int) -> tuple[Tables, Tables]:
    """Info events with the address in the table as loaded so far, whichever came first.

    State: the address table, which each batch brings up to date by the new changes alone.
    """
    keyed = rows.where(F.col("key").isNotNull())
    addresses = live_values(state["addresses"].unionByName(keyed.where(F.col("log") == "user_address").select("key", "seq", "value")))
    info = (keyed.where((F.col("log") == "user_info") & F.col("value").isNotNull())
            .select(F.col("seq").alias("info_seq"), "key", F.col("value").alias("info_value")))
    found = info.join(checked_broadcast(addresses.drop("seq")), "key").select(
        "info_seq", "key", F.concat("info_value", F.lit(ENRICH_SEPARATOR), "value").alias("joined"))
    return {"joined": found}, {"addresses": addresses}


LOOKUP = ArrivalJob(LOGS, {"addresses": TABLE_DDL}, look_up, in_step=False)


# -- table join ----------------------------------------------------------------------------

def join_tables(rows: DataFrame, state: Tables, after: int) -> tuple[Tables, Tables]:
    """Changes of the joined user table.  State: both tables."""
    keyed = rows.where(F.col("key").isNotNull())
    tables = {name: state[name].unionByName(keyed.where(F.col("side") == side).select("key", "seq", "value"))
              for side, name in enumerate(LOGS)}
    changes = joined_table_changes(*tables.values()).where(F.col("seq") > after)
    return {"changes": changes}, {name: live_values(df) for name, df in tables.items()}


TABLE_JOIN = ArrivalJob(LOGS, {name: TABLE_DDL for name in LOGS}, join_tables)


# -- jobs over stored logs -------------------------------------------------------------------

def user_interval_join_stream(spark: SparkSession, root: str) -> DataFrame:
    """Info and address events within a minute, as reported at each arrival: pairs, and events without a partner so far."""
    return replay(spark, INTERVAL_JOIN, root)[0]["joined"]


def user_address_enrich_stream(spark: SparkSession, root: str) -> DataFrame:
    """Info events with the address current at their arrival and the ``seq`` of the address record used."""
    return replay(spark, ENRICHMENT, root)[0]["enriched"]


def user_table_join_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of the joined user-info and user-address table, from both tables kept as state."""
    return replay(spark, TABLE_JOIN, root)[0]["changes"]


# -- reference SQL (DuckDB) --------------------------------------------------------------------

USER_INTERVAL_JOIN_STREAM_SQL = """
WITH e AS (SELECT 0 AS side, * FROM (SELECT DISTINCT * FROM user_info)
           UNION ALL SELECT 1, * FROM (SELECT DISTINCT * FROM user_address)),
t AS (SELECT side, seq, epoch_ms(ts) AS ms, split_part(value, ',', 1) AS user_id, value,
             max(epoch_ms(ts)) OVER (ORDER BY seq, side ROWS UNBOUNDED PRECEDING) AS clock FROM e WHERE value IS NOT NULL),
k AS (SELECT * FROM t WHERE ms >= clock - 86400000),
p AS (SELECT n.side, n.seq, n.user_id, n.value, o.seq AS other_seq, o.value AS other FROM k n
      LEFT JOIN k o ON o.user_id = n.user_id AND o.side != n.side AND abs(o.ms - n.ms) <= 60000
                   AND (o.seq < n.seq OR (o.seq = n.seq AND o.side < n.side)))
SELECT if(side = 0, seq, other_seq) AS left_seq, if(side = 0, other_seq, seq) AS right_seq, user_id,
       coalesce(if(side = 0, value, other), 'null') || '---' || coalesce(if(side = 0, other, value), 'null') AS joined FROM p"""
USER_ADDRESS_ENRICH_STREAM_SQL = """
WITH i AS (SELECT DISTINCT seq, key, value FROM user_info WHERE key IS NOT NULL AND value IS NOT NULL),
a AS (SELECT DISTINCT seq, key, value FROM user_address WHERE key IS NOT NULL)
SELECT i.seq AS info_seq, i.key, if(a.value IS NULL, NULL, a.seq) AS address_seq,
       i.value || ' come from ' || coalesce(a.value, 'null') AS joined
FROM i ASOF LEFT JOIN a ON i.key = a.key AND i.seq > a.seq"""
