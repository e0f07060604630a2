"""Writing to logs: appending records, publishing message records, tombstones.

A log is an append-only folder of Parquet files.  Appends never rewrite
existing files, and new records get arrival numbers (``seq``) above every
number already in the log, so readers see them as the latest changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.session import ensure_checkpoint_dir


def next_seq(log: DataFrame) -> int:
    """First free arrival number of a log."""
    top = log.agg(F.max("seq")).first()[0]
    return 0 if top is None else top + 1


def append_records(records: DataFrame, log: DataFrame, target: str) -> int:
    """Append ``records`` (in the log's schema, ``seq`` ignored) to the log at ``target``.

    Records are first checkpointed to the shared checkpoint folder, so the
    write does not re-read the log it extends and survives executor loss.
    New ``seq`` values are unique and above the log's largest.  Returns the
    number of records written.
    """
    ensure_checkpoint_dir(records.sparkSession)
    base = next_seq(log)
    fixed = records.checkpoint(eager=True)
    numbered = fixed.withColumn("seq", F.lit(base) + F.monotonically_increasing_id())
    numbered.select(*log.columns).write.mode("append").parquet(target)
    return fixed.count()


def append_tombstones(tombstones: DataFrame, log: DataFrame, target: str) -> int:
    """Append one delete per key of ``tombstones`` (columns key, deleted) to a changelog.

    The payload of a tombstone is null; its event time is the time of writing.
    """
    cols = []
    for field in log.schema.fields:
        if field.name == "key":
            cols.append(F.col("key"))
        elif field.name == "deleted":
            cols.append(F.lit(True).alias("deleted"))
        elif field.name == "ts":
            cols.append(F.current_timestamp().alias("ts"))
        elif field.name == "seq":
            cols.append(F.lit(0).cast("bigint").alias("seq"))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return append_records(tombstones.select(*cols), log, target)


def publish(records: DataFrame, target: str) -> None:
    """Append message records (seq, key bytes, value bytes, timestamp) to a message log."""
    records.select("seq", "key", "value", "timestamp").write.mode("append").parquet(target)


def read_messages(spark, path: str) -> DataFrame:
    """Read a message log back as text: seq, key, value, timestamp."""
    df = spark.read.parquet(path)
    return df.select("seq", F.decode("key", "UTF-8").alias("key"), F.decode("value", "UTF-8").alias("value"),
                     "timestamp")
