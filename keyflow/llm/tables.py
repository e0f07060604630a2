"""Reading the corpus tables and drawing training rows from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.joins import checked_broadcast


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` under folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """True for the quarter of documents that no model learns from."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_rows(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` of ``rows`` (all of them if there are fewer), chosen by a hash of ``key``.

    The choice depends on the key alone, so a lost task draws the same rows again.
    """
    total = rows.count()
    if total <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("training"), F.col(key)), F.lit(1 << 30)) < int(most / total * (1 << 30)))


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` whose ``doc_id`` is not in ``ids``; rows without an id stay."""
    return docs.join(checked_broadcast(ids.select("doc_id")), "doc_id", "left_anti").select(docs.columns)
