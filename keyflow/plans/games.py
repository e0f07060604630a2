"""Basketball shot jobs: strict JSON decoding and per-game scoreboards.

The shot log is a changelog keyed by player.  A valid payload is a shot; any
other payload (and a null one) deletes the key, which ends the player's
current game.  A game counts at most ten shots: the eleventh finishes it and
later shots change nothing until the next delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.codecs import decode_shot, parse_payload
from keyflow.operators.ordered import Split, layout_of, running
from keyflow.sources.logs import read_distinct

COUNTED_SHOTS = 10
BOARD_MIN_BEST = 8
IN_PROGRESS = "PROGRESS"


def shot_log(spark: SparkSession, root: str, where=None) -> DataFrame:
    """Distinct shot records (optionally only those matching ``where``)."""
    return read_distinct(spark, root, "shot_log", where)


def decoded(df: DataFrame) -> DataFrame:
    """Each record with its decoded shot, delete and corrupt flags and raw text."""
    # Parse once, decode once: each step is its own projection, so the
    # (costly) JSON parse and validation are not repeated per output column.
    parsed = df.withColumn("_v", parse_payload(F.col("value")))
    shots = parsed.withColumn("_shot", decode_shot(F.col("value"), F.col("_v")))
    shot = F.col("_shot")
    return shots.select("seq", "ts", "key", shot.player_name.alias("player_name"),
                        shot.score.alias("score"), shot.isNull().alias("deleted"),
                        (F.col("value").isNotNull() & shot.isNull()).alias("corrupt"),
                        F.col("value").alias("raw"))


def scoreboard(df: DataFrame, split: Split | None = None) -> DataFrame:
    """Shots that leave the current game in progress with a best score of at least 8.

    Two ordered scans per player number the games (a running count of deletes)
    and the shots within each game; only the first ten shots of a game can be
    in progress, so the per-game statistics run over groups of at most ten
    rows.
    """
    rows = decoded(df.where(F.col("key").isNotNull()))
    # One measurement serves both scans: the second runs over a subset of the
    # rows, and a hot game can only belong to a hot player.
    layout = layout_of(rows, ["key"], F.col("seq"), split)
    games = running(rows, ["key"], [F.col("seq")],
                    aggs={"game": ("sum", F.col("deleted").cast("long"))}, layout=layout)
    shots = running(games.where(~F.col("deleted")), ["key", "game"], [F.col("seq")],
                    aggs={"shot": ("count", F.lit(1))}, layout=layout)
    counted = shots.where(F.col("shot") <= COUNTED_SHOTS)
    so_far = (Window.partitionBy("key", "game").orderBy("shot")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    stats = counted.select(
        "seq", "key",
        F.first("player_name").over(so_far).alias("player_name"),
        F.col("shot").cast("int").alias("count"),
        F.max("score").over(so_far).alias("best_score"),
        F.col("score").alias("last_score"),
        F.lit(IN_PROGRESS).alias("status"))
    return stats.where(F.col("best_score") >= BOARD_MIN_BEST)


def shot_json_decode(spark: SparkSession, root: str) -> DataFrame:
    """The raw shot changelog decoded into typed rows, bad payloads flagged corrupt."""
    return decoded(shot_log(spark, root)).select(
        "seq", "ts", "key", "player_name", "score", "deleted", "corrupt", "raw")


def game_scoreboard(spark: SparkSession, root: str) -> DataFrame:
    """Running statistics of each player's unfinished game, while its best is at least 8."""
    return scoreboard(shot_log(spark, root, F.col("key").isNotNull()))


# -- reference SQL (DuckDB) ------------------------------------------------------

_DECODE = (
    "d AS (SELECT DISTINCT * FROM shot_log), "
    "v AS (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN "
    "len(list_filter(json_keys(value), lambda k: k NOT IN ('playerName', 'score'))) = 0 "
    "AND coalesce(json_type(value, '$.playerName') IN ('VARCHAR', 'NULL'), true) "
    "AND (json_type(value, '$.score') IS NULL OR (json_type(value, '$.score') IN ('BIGINT', 'UBIGINT') "
    "AND TRY_CAST(json_extract(value, '$.score') AS INTEGER) IS NOT NULL)) ELSE false END AS ok FROM d), "
    "s AS (SELECT seq, ts, key, value, ok, CASE WHEN ok THEN json_extract_string(value, '$.playerName') END "
    "AS player_name, CASE WHEN ok THEN coalesce(TRY_CAST(json_extract(value, '$.score') AS INTEGER), 0) END "
    "AS score FROM v)")

SHOT_JSON_DECODE_SQL = (f"WITH {_DECODE} SELECT seq, ts, key, player_name, score, NOT ok AS deleted, "
                        "(value IS NOT NULL AND NOT ok) AS corrupt, value AS raw FROM s")
GAME_SCOREBOARD_SQL = (
    f"WITH {_DECODE}, g AS (SELECT *, sum(CASE WHEN ok THEN 0 ELSE 1 END) OVER (PARTITION BY key ORDER BY seq) "
    "AS game FROM s WHERE key IS NOT NULL), "
    "n AS (SELECT *, row_number() OVER (PARTITION BY key, game ORDER BY seq) AS shot FROM g WHERE ok), "
    "b AS (SELECT seq, key, first(player_name) OVER w AS player_name, shot::INTEGER AS count, "
    "max(score) OVER w AS best_score, score AS last_score, 'PROGRESS' AS status FROM n WHERE shot <= 10 "
    "WINDOW w AS (PARTITION BY key, game ORDER BY shot ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) "
    "SELECT * FROM b WHERE best_score >= 8")
