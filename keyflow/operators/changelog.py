"""Changelog tables: compaction, snapshots, change streams and signed regrouping.

A changelog holds every change of a keyed table.  Reading it *as a table*
means: drop null keys, keep the last row per key by arrival (``seq``, not
event time), and only then drop keys whose last row is a delete.  Compacting
first matters: filtering deletes or values before compaction would let an
older version come back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.ordered import Split, running


def latest_per_key(changelog: DataFrame, key: str = "key", seq: str = "seq") -> DataFrame:
    """The last row per non-null key by ``seq``, tombstones included.

    ``max_by`` is partially aggregated before the shuffle, so a hot key costs
    one partial row per input split, not one task holding all its rows.
    Replayed copies are harmless: they are equal in every column.
    """
    others = [c for c in changelog.columns if c != key]
    return (changelog.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.max_by(F.struct(*others), F.col(seq)).alias("_row"))
            .select(key, "_row.*"))


def table_snapshot(changelog: DataFrame, is_delete: Column, key: str = "key",
                   seq: str = "seq") -> DataFrame:
    """Live rows of the table: compaction first, then deletes removed."""
    marked = changelog.withColumn("_delete", is_delete)
    return latest_per_key(marked, key, seq).where(~F.col("_delete")).drop("_delete")


def change_stream(changelog: DataFrame, is_delete: Column, key: str = "key",
                  seq: str = "seq", split: Split | None = None) -> DataFrame:
    """Every effective change of the table, in the order of ``seq`` per key.

    Upserts are always changes.  A delete is a change only when the key is live
    just before it; deleting an absent key changes nothing and emits nothing.
    Adds ``deleted``; expects one row per ``seq`` (de-duplicate first).
    """
    rows = (changelog.where(F.col(key).isNotNull())
            .withColumn("deleted", is_delete))
    walked = running(rows, [key], [F.col(seq)], previous=["deleted"], split=split)
    was_live = walked["previous"].isNotNull() & ~walked["previous.deleted"]
    return walked.where(~F.col("deleted") | was_live).drop("previous")


def signed_regroup(changelog: DataFrame, is_delete: Column, group: str, values: list[str],
                   key: str = "key", seq: str = "seq", split: Split | None = None) -> DataFrame:
    """Regroup a table by ``group`` as signed change rows.

    Each change of a key retracts its previous live row from that row's group
    (sign -1) and adds its new live row to the new group (sign +1).  Summing
    ``sign`` (or ``sign * value``) per group at any point gives the table's
    aggregate at that point, including groups that have emptied to zero.
    Rows whose group is null are in no group.  Expects one row per ``seq``.
    """
    rows = (changelog.where(F.col(key).isNotNull())
            .withColumn("_delete", is_delete))
    carried = [group, *values, "_delete"]
    walked = running(rows, [key], [F.col(seq)], previous=carried, split=split)
    prev = walked["previous"]
    retract = F.struct(F.lit(-1).alias("sign"), *[prev[c].alias(c) for c in [group, *values]])
    add = F.struct(F.lit(1).alias("sign"), *[F.col(c).alias(c) for c in [group, *values]])
    retract_ok = prev.isNotNull() & ~prev["_delete"] & prev[group].isNotNull()
    add_ok = ~F.col("_delete") & F.col(group).isNotNull()
    changes = F.filter(
        F.array(F.when(retract_ok, retract), F.when(add_ok, add)),
        lambda x: x.isNotNull())
    return (walked.select(seq, key, F.explode(changes).alias("_c"))
            .select(seq, "_c.sign", key, *[f"_c.{c}" for c in [group, *values]]))
