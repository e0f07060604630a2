"""Joins of streams and tables: interval, as-of (stream-table), lookup.

* ``interval_join`` pairs records of two streams with the same key whose
  times lie within a bound of each other.  Rows are bucketed by time so the
  equi-join key is ``(key, bucket)``: a hot key only meets partners from
  neighbouring buckets instead of all of its rows.
* ``as_of`` gives each query row the table row that was current for it: the
  greatest version among table rows of the same key whose time is before the
  query's.  It is an ordered scan over the union of both sides, so no key is
  ever paired with all of its history.
* ``checked_broadcast`` replicates a lookup table only after proving it small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.ordered import Layout, Split, layout_of, running

# Lookup tables up to this many rows are replicated to every task.
BROADCAST_MAX_ROWS = 2_000_000


def interval_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                  bound_ms: int) -> DataFrame:
    """Inner join on ``key`` with ``|left_ts - right_ts| <= bound_ms`` (both ends inclusive).

    Each left row is sent to the buckets ``b-1, b, b+1`` of width ``bound_ms``;
    each right row to its own bucket ``b``.  Every qualifying pair meets in
    exactly one bucket, so pairs are neither lost nor duplicated.  Apart from
    ``key``, the two sides must have distinct column names (rename them first);
    the output has the left columns, then the right ones without its key.
    """
    lms = F.unix_millis(F.col(left_ts))
    rms = F.unix_millis(F.col(right_ts))
    lb = left.withColumn("_lms", lms).withColumn(
        "_bucket", F.explode(F.sequence(F.floor(lms / bound_ms) - 1, F.floor(lms / bound_ms) + 1)))
    rb = right.withColumn("_rms", rms).withColumn("_rbucket", F.floor(rms / bound_ms))
    rb = rb.withColumnRenamed(key, "_rkey")
    joined = lb.join(rb, (lb[key] == rb["_rkey"]) & (lb["_bucket"] == rb["_rbucket"])
                     & (F.abs(lb["_lms"] - rb["_rms"]) <= bound_ms), "inner")
    return joined.drop("_lms", "_rms", "_bucket", "_rbucket", "_rkey")


def as_of(queries: DataFrame, table: DataFrame, query_key: Column, query_time: Column,
          table_key: Column, table_time: Column, version: Column, payload: list[str],
          strict: bool = True, split: Split | None = None, layout: Layout | None = None,
          keep_unkeyed: bool = True) -> DataFrame:
    """Attach to each query row the current table row as column ``match``.

    Current = among table rows with the same key and ``table_time`` before
    ``query_time`` (strictly, or at or before when ``strict`` is false), the
    one with the greatest ``version``.  ``match`` is a struct of ``version``
    and ``payload`` columns, null when no table row qualifies.  Query rows with
    a null key get no match; with ``keep_unkeyed`` false they are dropped,
    which lets the plan read ``queries`` once (it is used only in the scan).
    ``layout`` cuts the scan over keys ``_k`` and times ``_t`` (see
    ``lookup_layout``); by default the union is measured.
    """
    vtype = table.select(version.alias("v")).schema["v"].dataType
    match_type = F.struct(version.alias("version"), *[F.col(c) for c in payload])
    match_schema = table.select(match_type.alias("m")).schema["m"].dataType
    q_schema = queries.select(F.struct(*queries.columns).alias("q")).schema["q"].dataType
    # Equal times: a strict lookup must not see the table row, so queries sort first.
    q_kind, t_kind = (0, 1) if strict else (1, 0)
    q = queries.select(query_key.alias("_k"), query_time.alias("_t"), F.lit(q_kind).alias("_kind"),
                       F.struct(*queries.columns).alias("_q"),
                       F.lit(None).cast(match_schema).alias("_v"))
    t = (table.where(table_key.isNotNull())
         .select(table_key.alias("_k"), table_time.alias("_t"), F.lit(t_kind).alias("_kind"),
                 F.lit(None).cast(q_schema).alias("_q"),
                 F.struct(version.cast(vtype).alias("version"), *[F.col(c) for c in payload]).alias("_v")))
    both = q.where(F.col("_k").isNotNull()).unionByName(t)
    scanned = running(both, ["_k"], [F.col("_t"), F.col("_kind")],
                      aggs={"_cur": ("max", F.col("_v"))}, split=split, layout=layout)
    found = scanned.where(F.col("_kind") == q_kind).select("_q.*", F.col("_cur").alias("match"))
    if not keep_unkeyed:
        return found
    unkeyed = (queries.where(query_key.isNull())
               .withColumn("match", F.lit(None).cast(match_schema)))
    return found.unionByName(unkeyed)


def lookup_layout(sides: list[tuple[DataFrame, Column, Column]], split: Split | None = None) -> Layout:
    """Measure an ``as_of`` scan on cheaper inputs: ``(frame, key, time)`` per side.

    Typically the stored logs behind the queries and the table: replayed copies
    only inflate the counts, and no de-duplication or upstream job is re-run.
    """
    parts = [df.select(key.alias("_k"), time.alias("_t")) for df, key, time in sides]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return layout_of(union, ["_k"], F.col("_t"), split)


def checked_broadcast(table: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``table`` for broadcast only if it provably has at most ``max_rows`` rows.

    The row count is measured (one aggregate job); above the bound the table
    is returned unmarked and joins fall back to a shuffle.
    """
    if table.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(table)
    return table
