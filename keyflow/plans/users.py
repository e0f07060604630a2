"""User jobs over the user-info and user-address logs.

Both logs carry ``id,text`` values.  They are read three ways:

* as streams of events (interval joins pair events of the same user id,
  taken from the value, that happen within a minute of each other);
* as tables by record key (last value by arrival wins, a null value deletes);
* as a stream enriched from a table as it stood when each event arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import first_field
from keyflow.operators.changelog import change_stream, latest_per_key, table_snapshot
from keyflow.operators.joins import as_of, checked_broadcast, interval_join, lookup_layout
from keyflow.operators.ordered import Split, layout_of, running
from keyflow.sources.logs import read_distinct, read_log

JOIN_BOUND_MS = 60_000
PAIR_SEPARATOR = "---"
ENRICH_SEPARATOR = " come from "


def user_info(spark: SparkSession, root: str, where=None) -> DataFrame:
    """Distinct user-info records (optionally only those matching ``where``)."""
    return read_distinct(spark, root, "user_info", where)


def user_address(spark: SparkSession, root: str, where=None) -> DataFrame:
    """Distinct user-address records (optionally only those matching ``where``)."""
    return read_distinct(spark, root, "user_address", where)


def value_table(df: DataFrame) -> DataFrame:
    """A key/value log read as a table: null keys dropped, last by seq wins, null value deletes."""
    return table_snapshot(df.select("key", "value", "seq"), F.col("value").isNull())


# -- tables ----------------------------------------------------------------------

def users_by_id(df: DataFrame) -> DataFrame:
    """Upsert table keyed by the id in front of the first comma of the value."""
    rows = (df.where(F.col("value").isNotNull())
            .select(first_field(F.col("value")).alias("user_id"), "value", "seq"))
    return latest_per_key(rows, key="user_id")


def user_table_from_stream(spark: SparkSession, root: str) -> DataFrame:
    """The keyless user-info stream as a table of users keyed by id."""
    return users_by_id(user_info(spark, root, F.col("value").isNotNull())).select("user_id", "value", "seq")


def address_table_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The user-address log read as a table."""
    return value_table(user_address(spark, root, F.col("key").isNotNull())).select("key", "value", "seq")


def address_changelog(spark: SparkSession, root: str, split: Split | None = None) -> DataFrame:
    """Every change of the user-address table, deletes of live keys included."""
    rows = user_address(spark, root, F.col("key").isNotNull()).select("seq", "key", "value")
    return change_stream(rows, F.col("value").isNull(), split=split).select("seq", "key", "value", "deleted")


def user_table_join(spark: SparkSession, root: str) -> DataFrame:
    """Inner join of the user-info and user-address tables on their keys."""
    keyed = F.col("key").isNotNull()
    info = value_table(user_info(spark, root, keyed)).select("key", F.col("value").alias("info"))
    addr = value_table(user_address(spark, root, keyed)).select("key", F.col("value").alias("address"))
    return info.join(addr, "key").select(
        "key", F.concat(F.col("info"), F.lit(ENRICH_SEPARATOR), F.col("address")).alias("joined"))


def joined_table_changes(info: DataFrame, address: DataFrame, split: Split | None = None) -> DataFrame:
    """Every change of the joined user table, as a row of either log arrives.

    One ordered scan over both logs gives each row the latest value of its key
    in either table; a second tells whether the key was joined before the row.
    On equal ``seq`` info comes first.  A delete is emitted only for a key that
    was joined until then.
    """
    sides = [df.where(F.col("key").isNotNull()).select("seq", "key", "value", F.lit(side).alias("side"))
             for side, df in enumerate([info, address])]
    rows = sides[0].unionByName(sides[1])
    order = [F.col("seq"), F.col("side")]
    layout = layout_of(rows, ["key"], order[0], split)
    version = F.struct("seq", "value")
    tables = running(rows, ["key"], order, layout=layout,
                     aggs={"info": ("max", F.when(F.col("side") == 0, version)),
                           "address": ("max", F.when(F.col("side") == 1, version))})
    joined = F.concat(F.col("info.value"), F.lit(ENRICH_SEPARATOR), F.col("address.value"))
    now = tables.select("seq", "side", "key", joined.alias("joined"), joined.isNotNull().alias("live"))
    walked = running(now, ["key"], order, previous=["live"], layout=layout)
    return (walked.where(F.col("live") | F.coalesce(F.col("previous.live"), F.lit(False)))
            .select("seq", F.when(F.col("side") == 0, "info").otherwise("address").alias("source"), "key",
                    (~F.col("live")).alias("deleted"), "joined"))


def user_table_join_changes(spark: SparkSession, root: str, split: Split | None = None) -> DataFrame:
    """Every change of the joined user-info and user-address table."""
    keyed = F.col("key").isNotNull()
    return joined_table_changes(user_info(spark, root, keyed), user_address(spark, root, keyed), split)


# -- interval joins ----------------------------------------------------------------

def _sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    left = (user_info(spark, root, F.col("value").isNotNull())
            .select(F.col("seq").alias("left_seq"), first_field(F.col("value")).alias("user_id"),
                    F.col("ts").alias("left_ts"), F.col("value").alias("left_value")))
    right = (user_address(spark, root, F.col("value").isNotNull())
             .select(F.col("seq").alias("right_seq"), first_field(F.col("value")).alias("user_id"),
                     F.col("ts").alias("right_ts"), F.col("value").alias("right_value")))
    return left, right


def _pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    joined = interval_join(left, right, "user_id", "left_ts", "right_ts", JOIN_BOUND_MS)
    return joined.select("left_seq", "right_seq", "user_id",
                         F.concat("left_value", F.lit(PAIR_SEPARATOR), "right_value").alias("joined"))


def _left_alone(left: DataFrame, partners: DataFrame) -> DataFrame:
    alone = left.join(partners.select("left_seq").distinct(), "left_seq", "left_anti")
    return alone.select("left_seq", F.lit(None).cast("bigint").alias("right_seq"), "user_id",
                        F.concat("left_value", F.lit(PAIR_SEPARATOR + "null")).alias("joined"))


def _right_alone(right: DataFrame, pairs: DataFrame) -> DataFrame:
    alone = right.join(pairs.select("right_seq").distinct(), "right_seq", "left_anti")
    return alone.select(F.lit(None).cast("bigint").alias("left_seq"), "right_seq", "user_id",
                        F.concat(F.lit("null" + PAIR_SEPARATOR), "right_value").alias("joined"))


def user_interval_join_inner(spark: SparkSession, root: str) -> DataFrame:
    """Info and address events of the same user within one minute of each other."""
    left, right = _sides(spark, root)
    return _pairs(left, right)


def user_interval_join_left(spark: SparkSession, root: str) -> DataFrame:
    """The inner pairs plus info events that have no partner at all."""
    left, right = _sides(spark, root)
    pairs = _pairs(left, right)
    return pairs.unionByName(_left_alone(left, pairs))


def user_interval_join_outer(spark: SparkSession, root: str) -> DataFrame:
    """The inner pairs plus unmatched events of both sides."""
    left, right = _sides(spark, root)
    pairs = _pairs(left, right)
    return pairs.unionByName(_left_alone(left, pairs)).unionByName(_right_alone(right, pairs))


def user_interval_join_left_eager(spark: SparkSession, root: str) -> DataFrame:
    """Eager left join: an info event is reported unmatched at once when no partner
    arrived before it, and then paired as partners arrive."""
    left, right = _sides(spark, root)
    pairs = _pairs(left, right)
    earlier = pairs.where(F.col("right_seq") < F.col("left_seq"))
    return pairs.unionByName(_left_alone(left, earlier))


# -- stream-table joins --------------------------------------------------------------

def _enriched(spark: SparkSession, root: str, split: Split | None = None) -> DataFrame:
    info = (user_info(spark, root, F.col("key").isNotNull() & F.col("value").isNotNull())
            .select(F.col("seq").alias("info_seq"), "key", F.col("value").alias("info_value")))
    table = user_address(spark, root, F.col("key").isNotNull()).select("seq", "key", "value")
    # Measured on the stored logs, so the de-duplicated sides are not computed twice.
    layout = lookup_layout([(read_log(spark, root, "user_info").where(F.col("key").isNotNull()),
                             F.col("key"), F.col("seq")),
                            (read_log(spark, root, "user_address").where(F.col("key").isNotNull()),
                             F.col("key"), F.col("seq"))], split)
    found = as_of(info, table, F.col("key"), F.col("info_seq"), F.col("key"), F.col("seq"),
                  F.col("seq"), ["value"], strict=True, split=split, layout=layout, keep_unkeyed=False)
    return found.withColumn("address", F.col("match.value")).drop("match")


def user_address_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Info events with the address current when each arrived; no live address, no row."""
    rows = _enriched(spark, root)
    return (rows.where(F.col("address").isNotNull())
            .select("info_seq", "key",
                    F.concat("info_value", F.lit(ENRICH_SEPARATOR), "address").alias("joined")))


def user_address_enrich_left(spark: SparkSession, root: str) -> DataFrame:
    """Info events with the address current at arrival, 'null' when there is none."""
    rows = _enriched(spark, root)
    return rows.select("info_seq", "key",
                       F.concat("info_value", F.lit(ENRICH_SEPARATOR),
                                F.coalesce("address", F.lit("null"))).alias("joined"))


def user_address_global_join(spark: SparkSession, root: str) -> DataFrame:
    """Info events joined to a fully loaded, replicated address table by key."""
    info = (user_info(spark, root, F.col("key").isNotNull() & F.col("value").isNotNull())
            .select(F.col("seq").alias("info_seq"), "key", F.col("value").alias("info_value")))
    table = value_table(user_address(spark, root, F.col("key").isNotNull())).select(
        "key", F.col("value").alias("address"))
    return info.join(checked_broadcast(table), "key").select(
        "info_seq", "key", F.concat("info_value", F.lit(ENRICH_SEPARATOR), "address").alias("joined"))


# -- log clients ---------------------------------------------------------------------

def log_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the user-info log with its key, value and record time in ms."""
    return user_info(spark, root).select("seq", F.unix_millis("ts").alias("timestamp_ms"), "key", "value")


def as_message_records(df: DataFrame) -> DataFrame:
    """Keyed records in message-log layout: UTF-8 key and value bytes, ms timestamp."""
    return df.select("seq", F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"),
                     F.timestamp_millis(F.unix_millis("ts")).alias("timestamp"))


def publish_timestamped(spark: SparkSession, root: str) -> DataFrame:
    """User records as message-log records carrying their own event timestamps."""
    return as_message_records(user_info(spark, root))


# -- reference SQL (DuckDB) ------------------------------------------------------------

_SIDES = ("l AS (SELECT seq AS left_seq, split_part(value, ',', 1) AS user_id, ts, value "
          "FROM (SELECT DISTINCT * FROM user_info) WHERE value IS NOT NULL), "
          "r AS (SELECT seq AS right_seq, split_part(value, ',', 1) AS user_id, ts, value "
          "FROM (SELECT DISTINCT * FROM user_address) WHERE value IS NOT NULL), "
          "p AS (SELECT l.left_seq, r.right_seq, l.user_id, l.value || '---' || r.value AS joined "
          "FROM l JOIN r ON l.user_id = r.user_id AND abs(epoch_ms(l.ts) - epoch_ms(r.ts)) <= 60000)")
_LEFT_ALONE = ("SELECT left_seq, NULL::BIGINT AS right_seq, user_id, value || '---null' AS joined FROM l "
               "WHERE left_seq NOT IN (SELECT left_seq FROM {src})")
_TABLE = ("(SELECT key, value, seq FROM (SELECT DISTINCT * FROM {t}) WHERE key IS NOT NULL "
          "QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1)")
_ENRICH = ("i AS (SELECT DISTINCT seq, key, value FROM user_info WHERE key IS NOT NULL AND value IS NOT NULL), "
           "a AS (SELECT DISTINCT seq, key, value FROM user_address WHERE key IS NOT NULL), "
           "m AS (SELECT i.seq AS info_seq, i.key, i.value AS iv, a.value AS av FROM i "
           "ASOF LEFT JOIN a ON i.key = a.key AND i.seq > a.seq)")

USER_TABLE_FROM_STREAM_SQL = (
    "SELECT user_id, value, seq FROM (SELECT split_part(value, ',', 1) AS user_id, value, seq "
    "FROM (SELECT DISTINCT * FROM user_info) WHERE value IS NOT NULL) "
    "QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1")
ADDRESS_TABLE_SNAPSHOT_SQL = f"SELECT key, value, seq FROM {_TABLE.format(t='user_address')} WHERE value IS NOT NULL"
ADDRESS_CHANGELOG_SQL = (
    "WITH d AS (SELECT DISTINCT seq, key, value FROM user_address WHERE key IS NOT NULL), "
    "p AS (SELECT *, lag(value IS NULL) OVER w AS p_del, lag(seq) OVER w AS p_seq FROM d "
    "WINDOW w AS (PARTITION BY key ORDER BY seq)) "
    "SELECT seq, key, value, value IS NULL AS deleted FROM p "
    "WHERE value IS NOT NULL OR (p_seq IS NOT NULL AND NOT p_del)")
USER_TABLE_JOIN_SQL = (
    f"SELECT i.key, i.value || ' come from ' || a.value AS joined FROM {_TABLE.format(t='user_info')} i "
    f"JOIN {_TABLE.format(t='user_address')} a ON i.key = a.key "
    "WHERE i.value IS NOT NULL AND a.value IS NOT NULL")
USER_INTERVAL_JOIN_INNER_SQL = f"WITH {_SIDES} SELECT * FROM p"
USER_INTERVAL_JOIN_LEFT_SQL = f"WITH {_SIDES} SELECT * FROM p UNION ALL {_LEFT_ALONE.format(src='p')}"
USER_INTERVAL_JOIN_OUTER_SQL = (
    f"WITH {_SIDES} SELECT * FROM p UNION ALL {_LEFT_ALONE.format(src='p')} "
    "UNION ALL SELECT NULL::BIGINT AS left_seq, right_seq, user_id, 'null---' || value AS joined FROM r "
    "WHERE right_seq NOT IN (SELECT right_seq FROM p)")
USER_INTERVAL_JOIN_LEFT_EAGER_SQL = (
    f"WITH {_SIDES}, e AS (SELECT * FROM p WHERE right_seq < left_seq) "
    f"SELECT * FROM p UNION ALL {_LEFT_ALONE.format(src='e')}")
USER_ADDRESS_ENRICH_SQL = (f"WITH {_ENRICH} SELECT info_seq, key, iv || ' come from ' || av AS joined "
                           "FROM m WHERE av IS NOT NULL")
USER_ADDRESS_ENRICH_LEFT_SQL = (f"WITH {_ENRICH} SELECT info_seq, key, "
                                "iv || ' come from ' || coalesce(av, 'null') AS joined FROM m")
USER_ADDRESS_GLOBAL_JOIN_SQL = (
    "WITH i AS (SELECT DISTINCT seq, key, value FROM user_info WHERE key IS NOT NULL AND value IS NOT NULL) "
    f"SELECT i.seq AS info_seq, i.key, i.value || ' come from ' || a.value AS joined FROM i "
    f"JOIN {_TABLE.format(t='user_address')} a ON i.key = a.key WHERE a.value IS NOT NULL")
LOG_SCAN_SQL = "SELECT DISTINCT seq, epoch_ms(ts) AS timestamp_ms, key, value FROM user_info"
PUBLISH_TIMESTAMPED_SQL = ("SELECT DISTINCT seq, encode(key) AS key, encode(value) AS value, "
                           "make_timestamp(epoch_ms(ts) * 1000) AS timestamp FROM user_info")
USER_TABLE_JOIN_CHANGES_SQL = (
    "WITH t AS (SELECT seq, 0 AS side, key, value FROM (SELECT DISTINCT * FROM user_info) UNION ALL "
    "SELECT seq, 1, key, value FROM (SELECT DISTINCT * FROM user_address)), "
    "v AS (SELECT *, arg_max({'v': value}, seq) FILTER (side = 0) OVER w AS i, "
    "arg_max({'v': value}, seq) FILTER (side = 1) OVER w AS a FROM t WHERE key IS NOT NULL "
    "WINDOW w AS (PARTITION BY key ORDER BY seq, side)), "
    "j AS (SELECT *, i.v || ' come from ' || a.v AS joined FROM v) "
    "SELECT seq, if(side = 0, 'info', 'address') AS source, key, joined IS NULL AS deleted, joined FROM j "
    "QUALIFY joined IS NOT NULL OR lag(joined) OVER (PARTITION BY key ORDER BY seq, side) IS NOT NULL")
