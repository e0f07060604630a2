"""Ordered scans per key: running aggregates and the previous row.

Many jobs walk each key's records in arrival order: running totals, the n-th
occurrence of a word, a table's previous version, the stream time of a log.
The obvious plan, ``Window.partitionBy(key).orderBy(seq)``, sends every row of
a key to one task.  With a hot key (a guest customer, the busiest seller, the
whole log when there is no key) that task holds a large share of the data.

``running`` keeps the window plan for ordinary keys and splits hot keys:

1. A cheap pass measures the input (``layout_of``); when it is larger than one
   block, a count per key finds the *hot* keys.  The threshold is at least
   ``rows / max_hot_keys``, so at most ``max_hot_keys`` keys can be hot -- a
   proven bound on the list brought to the driver and broadcast back.
2. Rows of a hot key are cut into blocks by ranges of the first order column,
   so each block holds about ``block_rows`` rows.
3. The window runs per ``(key, block)``; each block also yields one summary
   row.  A window over the small summary table gives, for every block, the
   aggregate of all earlier blocks (the *carry*), which is joined back and
   combined with the in-block result.

The result equals the single-window plan exactly, for sums (up to floating
point association; use decimals for money), counts, minima, maxima (also of
structs, which gives "latest row by version") and the previous row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, LongType, TimestampNTZType, TimestampType

_AGG = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
# How earlier-block summaries combine into a carry, and carry with in-block.
_CARRY = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


@dataclass(frozen=True)
class Split:
    """When and how finely hot keys are split.

    ``block_rows`` -- target rows per block of a hot key (and the size above
    which a key is hot).  ``max_hot_keys`` bounds the broadcast hot-key table.
    ``max_blocks`` bounds the number of blocks per key, and so the carry table
    (one small row per block).
    """

    block_rows: int = 1 << 20
    max_hot_keys: int = 4096
    max_blocks: int = 1 << 20


DEFAULT_SPLIT = Split()
# Quantiles that a hot key is cut at, at most, and how many of them a search skips at first.
MAX_CUTS, CUT_STEP = 4096, 64

# Session settings that override the defaults, e.g. spark.keyflow.ordered.blockRows=4000000.
SPLIT_CONF = {"block_rows": "spark.keyflow.ordered.blockRows",
              "max_hot_keys": "spark.keyflow.ordered.maxHotKeys",
              "max_blocks": "spark.keyflow.ordered.maxBlocks"}


def split_for(df: DataFrame, split: Split | None = None) -> Split:
    """The split to use: the one given, else session settings over the defaults."""
    if split is not None:
        return split
    conf = df.sparkSession.conf
    values = {field: int(conf.get(key, str(getattr(DEFAULT_SPLIT, field)))) for field, key in SPLIT_CONF.items()}
    base = Split(**values)
    return DEFAULT_SPLIT if base == Split() else base


def _position(df: DataFrame, col: Column) -> Column:
    """A numeric version of the first order column, used to cut blocks."""
    dtype = df.select(col.alias("_p")).schema["_p"].dataType
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.unix_micros(col.cast("timestamp"))
    if isinstance(dtype, DateType):
        return F.unix_date(col).cast("long")
    return col.cast("long")


def every_nth(numbers: Column, step: int) -> Column:
    """Every ``step``-th item of an array."""
    return F.filter(numbers, lambda _, i: i % step == step - 1)


def count_below(numbers: Column, coarse: Column, step: int, value: Column) -> Column:
    """How many of the sorted ``numbers`` are below ``value``; ``coarse`` is ``every_nth(numbers, step)``."""
    group = F.size(F.filter(coarse, lambda c: c < value)) * step
    return group + F.size(F.filter(F.slice(numbers, group + 1, step), lambda c: c < value))


def _null_safe_on(left: DataFrame, right: DataFrame, pairs: Iterable[tuple[str, str]]) -> Column:
    cond = F.lit(True)
    for lcol, rcol in pairs:
        cond = cond & left[lcol].eqNullSafe(right[rcol])
    return cond


@dataclass(frozen=True)
class Layout:
    """How a scan is cut: the range and count of the first order column, and hot keys.

    ``hot`` lists the hot values of ``hot_keys`` with the positions that end
    their blocks (at most ``max_hot_keys`` entries of ``(key tuple, cuts)``);
    ``None`` means nothing is split.  For a keyless scan, ``hot_keys`` is empty and ``hot`` is
    ``[((), nblocks)]`` when the whole sequence is split.  Each hot key is cut
    into its own number of blocks, so blocks hold about ``block_rows`` rows.
    """

    lo: int
    hi: int
    n: int
    nblocks: int
    hot_keys: tuple[str, ...]
    hot: list[tuple] | None


def layout_of(df: DataFrame, keys: list[str], first: Column | str, split: Split | None = None) -> Layout:
    """Measure ``df`` to decide how ``running`` cuts it (one or two small jobs).

    The first job reads only the first order column; the second, run only when
    the input is larger than one block, counts rows per key and returns the
    hot keys, of which there are at most ``max_hot_keys`` by construction.
    """
    split = split_for(df, split)
    first = F.col(first) if isinstance(first, str) else first
    pos = _position(df, first)
    stats = df.select(pos.alias("_pos")).agg(F.min("_pos").alias("lo"), F.max("_pos").alias("hi"),
                                              F.count(F.lit(1)).alias("n")).first()
    lo, hi, n = stats["lo"], stats["hi"], stats["n"] or 0
    if not n or lo is None:
        return Layout(0, 0, n, 1, tuple(keys), None)
    nblocks = max(1, min(split.max_blocks, math.ceil(n / split.block_rows)))
    if nblocks == 1:
        return Layout(lo, hi, n, 1, tuple(keys), None)
    if not keys:
        return Layout(lo, hi, n, nblocks, (), [((), nblocks)])
    threshold = max(split.block_rows, math.ceil(n / split.max_hot_keys))
    counts = {tuple(r[k] for k in keys): r["count"]
              for r in df.groupBy(*keys).count().where(F.col("count") > threshold).collect()}
    if not counts:
        return Layout(lo, hi, n, nblocks, tuple(keys), None)
    # Each hot key is cut at its own quantiles, so a short burst is spread over as many blocks as a steady flow.
    cuts = min(split.max_blocks, MAX_CUTS, math.ceil(max(counts.values()) / split.block_rows))
    table = df.sparkSession.createDataFrame(list(counts), df.select(*keys).schema).select(
        *[F.col(k).alias(f"_hk{i}") for i, k in enumerate(keys)])
    rows = df.withColumn("_pos", pos)
    rows = rows.join(F.broadcast(table), _null_safe_on(rows, table, [(k, f"_hk{i}") for i, k in enumerate(keys)]))
    found = rows.groupBy(*keys).agg(F.percentile_approx("_pos", [i / cuts for i in range(1, cuts + 1)],
                                                        max(10_000, 20 * cuts)).alias("at")).collect()
    hot = []
    for r in found:
        key = tuple(r[k] for k in keys)
        every = max(1, cuts * split.block_rows // counts[key])
        hot.append((key, sorted(set(r["at"][every - 1::every]))))
    return Layout(lo, hi, n, nblocks, tuple(keys), hot)


def fixed_blocks(width: int) -> Layout:
    """A keyless cut into blocks of ``width`` consecutive positions, without measuring.

    For scans whose first order column is a dense integer position (such as a
    time bucket), a block then holds at most ``width`` positions' rows.
    """
    return Layout(0, width - 1, 0, 1, (), [((), 1)])


def _in_blocks(df: DataFrame, first: Column, layout: Layout) -> DataFrame:
    """``df`` with each row's block (``_blk``) and whether its key is split (``_hot``)."""
    d = df.withColumn("_pos", _position(df, first))
    if layout.hot is None:
        return d.withColumn("_blk", F.lit(0).cast("long"))
    if not layout.hot_keys:
        width = (layout.hi - layout.lo) // layout.hot[0][1] + 1
        cut = F.floor((F.col("_pos") - F.lit(layout.lo)) / F.lit(width)).cast("long")
        return d.withColumn("_hot", F.lit(True)).withColumn("_blk", cut)
    schema = d.select(*layout.hot_keys).schema.add("_cuts", ArrayType(LongType()))
    table = d.sparkSession.createDataFrame([(*values, cuts) for values, cuts in layout.hot], schema).select(
        *[F.col(k).alias(f"_hk{i}") for i, k in enumerate(layout.hot_keys)], "_cuts",
        every_nth(F.col("_cuts"), CUT_STEP).alias("_coarse"), F.lit(True).alias("_hot"))
    # At most max_hot_keys rows by construction of the threshold.
    d = (d.join(F.broadcast(table),
                _null_safe_on(d, table, [(k, f"_hk{i}") for i, k in enumerate(layout.hot_keys)]), "left")
         .drop(*[f"_hk{i}" for i in range(len(layout.hot_keys))]))
    cut = count_below(F.col("_cuts"), F.col("_coarse"), CUT_STEP, F.coalesce("_pos", F.lit(-(1 << 63))))
    d = d.withColumn("_hot", F.coalesce(F.col("_hot"), F.lit(False)))
    d = d.withColumn("_blk", F.when(F.col("_hot"), cut.cast("long")).otherwise(F.lit(0).cast("long")))
    return d.drop("_cuts", "_coarse")


def _with_carry(rows: DataFrame, keys: list[str], blocks: DataFrame, carried: dict[str, Column]) -> DataFrame:
    """``rows`` with columns ``carried`` of their block in ``blocks``, which has a row for each block.

    A block stands for about ``block_rows`` rows, so ``blocks`` is small and is
    replicated: the rows stay where they are.
    """
    carry = blocks.select(*[F.col(c).alias(f"_ck{i}") for i, c in enumerate(keys)], F.col("_blk").alias("_cblk"),
                          *[col.alias(name) for name, col in carried.items()])
    cond = _null_safe_on(rows, carry, [(k, f"_ck{i}") for i, k in enumerate(keys)]) & (rows["_blk"] == carry["_cblk"])
    return rows.join(F.broadcast(carry), cond, "left").drop(*[f"_ck{i}" for i in range(len(keys))], "_cblk")


def running(df: DataFrame, keys: list[str], order: list[Column | str],
            aggs: dict[str, tuple[str, Column]] | None = None,
            previous: list[str] | None = None,
            split: Split | None = None, layout: Layout | None = None,
            carry_from: DataFrame | None = None) -> DataFrame:
    """Add running aggregates (current row included) and the previous row per key.

    ``keys``     -- partition columns; empty means the whole input is one sequence.
    ``order``    -- a total order within a key; the first item must be numeric,
                    a date or a timestamp (it is cut into blocks for hot keys).
    ``aggs``     -- ``{name: (kind, column)}``, kind one of sum, count, max, min;
                    the column may use ``previous``.
    ``previous`` -- columns of the preceding row, added as struct column
                    ``previous`` (null on a key's first row).
    ``layout``   -- a cut measured earlier (``layout_of``), e.g. on the same rows
                    for a second scan, or on a cheaper input that bounds this one;
                    its hot keys must be a subset of ``keys``.
    ``carry_from`` -- rows with the same aggregates and last row in every block as
                    ``df``, if they cost less: hot keys are read twice, and ``df`` would
                    be computed again.  Replayed copies change no maximum, for example.
    """
    aggs = dict(aggs or {})
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    base_cols = df.columns
    layout = layout or layout_of(df, keys, order_cols[0], split)
    hot = layout.hot is not None

    part = [*keys, "_blk"]
    w_rows = Window.partitionBy(*part).orderBy(*order_cols)
    w_run = w_rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_blk = Window.partitionBy(*keys).orderBy("_blk")
    w_before = w_blk.rowsBetween(Window.unboundedPreceding, -1)

    out = _in_blocks(df, order_cols[0], layout)
    if hot:
        again = (out if carry_from is None else _in_blocks(carry_from, order_cols[0], layout)).where(F.col("_hot"))
    if previous:
        before = F.lag(F.struct(*previous), 1).over(w_rows)
        if hot:
            last = again.groupBy(*part).agg(F.max_by(F.struct(*previous), F.struct(*order_cols)).alias("_last"))
            out, again = (_with_carry(rows.withColumn("_in_prev", before), keys, last, {"_carry_prev": F.lag("_last", 1).over(w_blk)})
                          .withColumn("previous", F.coalesce("_in_prev", "_carry_prev")).drop("_in_prev", "_carry_prev")
                          for rows in (out, again))
        else:
            out = out.withColumn("previous", before)

    for name, (kind, col) in aggs.items():
        out = out.withColumn(f"_in_{name}", _AGG[kind](col).over(w_run))
    if hot and aggs:
        blocks = again.groupBy(*part).agg(*[_AGG[kind](col).alias(f"_blk_{name}") for name, (kind, col) in aggs.items()])
        out = _with_carry(out, keys, blocks, {f"_carry_{name}": _CARRY[kind](f"_blk_{name}").over(w_before)
                                              for name, (kind, _) in aggs.items()})
    for name, (kind, _) in aggs.items():
        inner = value = F.col(f"_in_{name}")
        if hot:
            outer = F.col(f"_carry_{name}")
            if kind in ("sum", "count"):
                # Null only while every value so far is null, as in an unsplit window.
                zero = F.lit(0).cast(out.schema[f"_in_{name}"].dataType)
                value = F.when(inner.isNotNull() | outer.isNotNull(), F.coalesce(inner, zero) + F.coalesce(outer, zero))
            else:
                value = F.greatest(inner, outer) if kind == "max" else F.least(inner, outer)
        out = out.withColumn(name, value)

    extra = list(aggs) + (["previous"] if previous else [])
    return out.select(*[F.col(c) for c in base_cols if c not in extra], *[F.col(c) for c in extra])


def with_stream_time(df: DataFrame, ts: str = "ts", seq: str = "seq",
                     name: str = "stream_time", split: Split | None = None,
                     layout: Layout | None = None, carry_from: DataFrame | None = None) -> DataFrame:
    """Add the stream time of every record: the largest event time seen so far.

    "So far" means over records with ``seq`` up to and including its own, so
    stream time never goes back and a record that arrives out of order sees
    the time already reached by the records before it.  The log is one
    sequence; it is cut into blocks of arrival order (see ``running``).
    """
    return running(df, [], [F.col(seq)], {name: ("max", F.col(ts))}, split=split, layout=layout, carry_from=carry_from)
