"""Finding benchmark items inside documents by size-partitioned MinHash.

An item is short and a document may be very long, so signatures of equal length
would hardly ever agree.  Items are therefore partitioned by their number of word
shingles.  The MinHash sketch of an item holds its shingle hashes below a limit
that its partition sets: the shorter the items, the larger the share of hashes
kept, so every sketch has about the same size.  A document is searched with all
its hashes below the highest limit, so an item inside it shares its whole sketch
however long the document is.  Documents and items that share a value are
candidates, and count only if enough of the item's shingles are in the document.

An item with fewer words than a shingle is one shingle of its own length, and is
looked for among the documents' shingles of that length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.tables import without
from keyflow.operators.joins import checked_broadcast
from keyflow.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# Hashes that a sketch has on average, for the largest items of a partition.  An item with
# the share above in a document goes unseen if none of them is shared: below 1 in 10,000.
SKETCH = 24


def words_of(text: str) -> Column:
    """Runs of letters and digits of column ``text`` in lower case; none for a null."""
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def with_shingles(rows: DataFrame, text: str, keep: list[str], size: int = SHINGLE_WORDS) -> DataFrame:
    """Columns ``keep`` and the hashes of the shingles of ``size`` words of ``text``, in order, as ``shingles``.

    Words are runs of letters and digits, in lower case.  A text with fewer
    words than a shingle has one; a text without words (empty, null) has none.
    """
    at = F.sequence(F.lit(0), F.greatest(F.size("_words") - size, F.lit(0)))
    hashes = F.transform(at, lambda i: F.xxhash64(*[F.get(F.col("_words"), i + k) for k in range(size)]))
    return (rows.select(*keep, words_of(text).alias("_words"))
            .select(*keep, F.when(F.size("_words") > 0, hashes).otherwise(F.array().cast("array<long>")).alias("shingles")))


def _sketch(item: Column) -> Column:
    """The item's hashes below its partition's limit, or its smallest one.

    Partitions hold the items of up to 8, 16, 32 ... shingles.
    """
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.size(item))))
    # Hashes are spread evenly over the signed 64-bit numbers.
    limit = (F.least(F.lit(1.0), SKETCH / largest) - 0.5) * 2.0**64
    return F.filter(item, lambda h: (h.cast("double") < limit) | (h == F.array_min(item)))


def _short_items(docs: DataFrame, items: DataFrame) -> DataFrame | None:
    """(doc_id, item_id, containment) for items of two words up to less than a shingle; None if there are none."""
    counted = items.where("item_id is not null").select("item_id", "text", F.size(words_of("text")).alias("_n"))
    lengths = counted.where(F.col("_n").between(2, SHINGLE_WORDS - 1)).select("_n").distinct().collect()
    found = None
    for length in sorted(r["_n"] for r in lengths):  # at most SHINGLE_WORDS - 2 of them
        wanted = with_shingles(counted.where(F.col("_n") == length), "text", ["item_id"], length).select(
            "item_id", F.explode("shingles").alias("value"))
        highest = wanted.agg(F.max("value")).first()[0]
        values = F.filter("shingles", lambda h: h <= F.lit(highest).cast("long"))
        held = (with_shingles(docs, "text", ["doc_id"], length).select("doc_id", F.explode(values).alias("value"))
                .join(checked_broadcast(wanted), "value").select("doc_id", "item_id", F.lit(1.0).alias("containment")))
        found = held if found is None else found.unionByName(held)
    return found


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, containment) for each item that a document holds at least that share of.

    Containment is the share of the item's distinct shingles that the whole
    document has; an item of two to four words must occur as it stands, and a
    single word must be the whole document.  Rows without an id or without words give no result; repeated
    rows count once.  Items and candidates are replicated only if their measured
    size allows it.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sets = (with_shingles(items.where("item_id is not null"), "text", ["item_id"])
            .select("item_id", F.array_distinct("shingles").alias("item")).where(F.size("item") > 0))
    index = sets.select("item_id", F.explode(_sketch(F.col("item"))).alias("value"))
    highest = index.agg(F.max("value")).first()[0]
    known = docs.where("doc_id is not null")
    values = F.filter("shingles", lambda h: h <= F.lit(highest).cast("long"))
    candidates = (with_shingles(known, "text", ["doc_id"]).select("doc_id", F.explode(values).alias("value"))
                  .join(checked_broadcast(index), "value").select("doc_id", "item_id").distinct().checkpoint())
    wanted = candidates.groupBy("doc_id").agg(F.collect_set("item_id").alias("items"))
    found = (with_shingles(known.join(checked_broadcast(wanted), "doc_id"), "text", ["doc_id", "items"])
             .select("doc_id", "shingles", F.explode("items").alias("item_id"))
             .join(checked_broadcast(sets), "item_id"))
    found = (found.select("doc_id", "item_id", (F.size(F.array_intersect("item", "shingles")) / F.size("item")).alias("containment"))
             .where(F.col("containment") >= containment))
    short = _short_items(known, items)
    return (found.unionByName(short) if short is not None else found).distinct()


def decontaminate(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    return without(docs, contained_items(docs, items).select("doc_id").distinct())
