"""Message topics in the record layout of Spark's Kafka source.

A topic record has ``key`` and ``value`` as bytes, plus ``topic``,
``partition``, ``offset`` and ``timestamp``.  ``from_topic_records`` turns
such records into a log of the library's layout: ``seq`` from the order of append time and
position in the topic, ``ts`` from the record timestamp, and the payload columns decoded
from JSON with the log's fixed schema (a payload that does not decode, and a
null value, become a tombstone on changelogs).

``stream_topic`` and ``write_topic`` use Spark's Kafka connector, which must
be on the classpath (the ``spark-sql-kafka`` package); file logs in the same
layout work with ``from_topic_records`` alone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.codecs import ISO_MILLIS
from keyflow.operators.ordered import running
from keyflow.sources.logs import LOG_DDL

# In a stream's arrival numbers, below the milliseconds of append time: 1024 partitions, and 4096 records of a partition in one millisecond.
PARTITION_BITS, OFFSET_BITS = 10, 12
# Logs whose value is a single text column, not a JSON record.
TEXT_VALUED = {"text_lines", "user_info", "user_address", "shot_log", "heartbeats"}
CHANGELOGS = {"patient_changes", "room_changes", "staff_changes"}


def topic_seq(timestamp: Column, partition: Column, offset: Column) -> Column:
    """An arrival number for streams: by append time, then partition, then offset.

    It holds the low bits of partition and offset only, so it can repeat among
    records of one millisecond that are 4096 offsets or 1024 partitions apart.
    """
    return (F.shiftleft(F.unix_millis(timestamp), PARTITION_BITS + OFFSET_BITS)
            + partition.cast("long") % (1 << PARTITION_BITS) * (1 << OFFSET_BITS)
            + offset.cast("long") % (1 << OFFSET_BITS))


def numbered(records: DataFrame, after: int = 0) -> DataFrame:
    """Stored topic records, each once, with their rank by append time, partition and offset as ``seq``.

    The first number is ``after`` + 1.
    """
    place = [c for c in ("topic", "partition", "offset") if c in records.columns]
    ranked = running(records.dropDuplicates(place), [], ["timestamp", *place], {"seq": ("count", F.lit(1))})
    return ranked.withColumn("seq", F.col("seq") + F.lit(after))


def _payload_fields(name: str) -> list[tuple[str, str]]:
    envelope = {"seq", "ts", "key", "deleted"}
    fields = []
    for part in LOG_DDL[name].split(", "):
        col, dtype = part.split(" ", 1)
        if col not in envelope:
            fields.append((col, dtype))
    return fields


def from_topic_records(records: DataFrame, name: str, after: int = 0) -> DataFrame:
    """Records of a topic (Kafka layout) as log ``name`` with its fixed schema.

    Stored records are numbered from ``after`` + 1; to append to a log, give its
    largest ``seq``.  A stream's records are numbered by ``topic_seq``.
    """
    if records.isStreaming:
        records = records.withColumn("seq", topic_seq(F.col("timestamp"), F.col("partition"), F.col("offset")))
    else:
        records = numbered(records, after)
    key = F.decode(F.col("key"), "UTF-8")
    text = F.decode(F.col("value"), "UTF-8")
    base = [F.col("seq"), F.col("timestamp").alias("ts")]
    fields = _payload_fields(name)
    if name in TEXT_VALUED:
        if name == "heartbeats":
            return records.select(*base, text.alias("patient_id"))
        return records.select(*base, key.alias("key"), text.alias("value"))
    # Records name their fields in camel case.
    wire = {c: re.sub(r"_([a-z])", lambda m: m[1].upper(), c) for c, _ in fields}
    schema = ", ".join(f"{wire[c]} {t}" for c, t in fields)
    parsed = F.from_json(text, schema, {"mode": "PERMISSIVE", "timestampFormat": ISO_MILLIS, "timeZone": "UTC"})
    cols = [parsed.getField(wire[c]).alias(c) for c, _ in fields]
    if name in CHANGELOGS:
        undecodable = F.col("value").isNull() | F.try_parse_json(text).isNull() | (F.trim(text) == "null")
        return records.select(*base, key.alias("key"), undecodable.alias("deleted"),
                              *[F.when(~undecodable, c).alias(n) for c, (n, _) in zip(cols, fields)])
    return records.select(*base, *cols)


def stream_topic(spark: SparkSession, servers: str, topic: str, name: str,
                 starting: str = "earliest") -> DataFrame:
    """Stream a topic as log ``name``, from its earliest (or latest) offsets."""
    records = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
               .option("subscribe", topic).option("startingOffsets", starting).load())
    return from_topic_records(records, name)


def to_topic_records(df: DataFrame, key: Column, value: Column) -> DataFrame:
    """Key and value as UTF-8 bytes, the layout Spark's Kafka sink writes."""
    return df.select(F.encode(key, "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"))


def write_topic(df: DataFrame, servers: str, topic: str, checkpoint: str):
    """Start writing key/value records (see ``to_topic_records``) to a topic."""
    return (df.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("checkpointLocation", checkpoint).start())
