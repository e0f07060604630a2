"""Document fingerprints from spot signatures.

A spot is a common word with the next two content words after it.  Running text
is full of such spots while menus and lists have few, and a local edit changes
only the spots around it.  A document's fingerprint is the set of its spots'
hashes; two documents are as alike as the Jaccard similarity of their sets.
Sets whose sizes differ too much can't be similar, so they are partitioned by
size and only neighbouring partitions are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.components import components
from keyflow.operators.ordered import count_below
from keyflow.session import ensure_checkpoint_dir

# Common words of English, French, German and Spanish that spots start from.
ANCHORS = tuple(sorted(set("""
a an and are as at be but by for from had has have he her his i in is it not of on or she that the they this to was we
were which with you
au aux avec ce dans de des du elle en et est il la le les mais ne par pas pour que qui sur un une
als auf aus bei das dem den der des die ein eine einer er es für im ist mit nicht sich sie und von war zu
como con del el ella en es la las lo los más no o para pero por que se sin su un una y
""".split())))
CONTENT_WORDS = 2
# Words after an anchor that are searched for content words; so many words without an anchor make the next one an anchor.
REACH = 8
SIMILARITY = 0.8
# Documents of a bucket that one task compares with as many others.
BLOCK = 1024
# Documents sorted side by side, and the most split points kept for that.
SHARD_ROWS, MAX_SHARDS = 500, 1 << 16


def with_spots(rows: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``rows`` with a sorted array of spot hashes for each text: ``texts`` maps new columns to text columns.

    Words are runs of letters and digits in lower case.  Where a stretch has no
    common word, its words serve as anchors, so lists have spots too.  A text
    without words (empty, null) has an empty array.
    """
    keep = rows.columns
    for name, text in texts.items():
        words = F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
        rows = (rows.withColumn("_words", words)
                .withColumn("_content", F.transform("_words", lambda w: F.when(~w.isin(*ANCHORS), w))))

        def spot(i: Column) -> Column:
            chain = F.filter(F.slice("_content", i + 2, REACH), lambda w: w.isNotNull())
            anchor = F.get("_content", i).isNull() | (
                ~F.exists(F.slice("_content", F.greatest(i - REACH + 2, F.lit(1)), F.least(i, F.lit(REACH - 1))),
                          lambda w: w.isNull()))
            hashed = F.xxhash64(F.get("_words", i), *[F.get(chain, k) for k in range(CONTENT_WORDS)])
            return F.when(anchor, F.shiftright(hashed, 32).cast("int"))

        at = F.when(F.size("_words") > 0, F.sequence(F.lit(0), F.size("_words") - 1)).otherwise(F.array().cast("array<int>"))
        rows = rows.withColumn(name, F.sort_array(F.array_distinct(F.filter(F.transform(at, spot), lambda h: h.isNotNull()))))
    return rows.select(*keep, *texts)


def as_text(spots: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each spot."""
    return F.array_join(F.transform(spots, lambda h: F.lpad(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two spot arrays, 0 if it can't reach ``least``; 1 for two empty ones.

    The smaller size over the larger bounds the similarity, so sets of too
    different sizes are not compared.
    """
    both = F.size(F.array_intersect(a, b))
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    return (F.when(large == 0, 1.0).when((small == 0) | (small < large * least), 0.0)
            .otherwise(both / (small + large - both)))


def _between_components(rows: DataFrame, roots: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of documents that share a bucket of ``rows``, are in different components and may be similar."""
    tied = rows.join(roots, F.col("id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "id")).drop("node")
    # Buckets of up to three documents have been compared in full.
    open_ = (tied.groupBy("part", "spot").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
             .where("n > 3 and low != high").select("part", "spot", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    # Every document is in one block of its bucket, and each pair of blocks is compared by itself.
    dealt = (tied.join(open_, ["part", "spot"]).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")))
    here = ["part", "spot", "i", "j"]
    one, two = (dealt.select(*here, *[F.col(c).alias(f"{c}_{side}") for c in ("id", "root", "own", "size", "place")])
                for side in ("a", "b"))
    # Sets are sorted, so what they share lies before this spot in both, or from it on in both.
    most = F.least("place_a", "place_b") + F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    return (one.join(two, here).where((F.col("id_a") < F.col("id_b")) & (F.col("root_a") != F.col("root_b"))
                                      & ((F.col("i") == F.col("j")) | (F.col("own_a") != F.col("own_b")))
                                      & (most >= least * (F.col("size_a") + F.col("size_b") - most)))
            .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct())


def near_copies(prints: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """(doc_id, copy_of) for the rows of (doc_id, spots): the smallest id of each group of similar documents.

    Similar sets share one of their rarest-by-hash spots, and their sizes lie
    in the same partition or neighbouring ones.  In each bucket of such a spot
    every document is first compared with the first and the last, which joins
    most of a large group of copies; then only documents of different
    components are compared, so no link between components is missed.
    """
    ensure_checkpoint_dir(prints.sparkSession)
    sets = (prints.where("doc_id is not null").groupBy("spots").agg(F.min("doc_id").alias("id"))
            .withColumn("size", F.size("spots")).checkpoint())
    part = F.floor(F.log(F.greatest(F.col("size"), F.lit(1)).cast("double")) / F.log(F.lit(1 / least))).cast("int")
    prefix = F.slice("spots", 1, F.greatest(F.lit(1), F.col("size") - F.ceil(F.col("size") * least).cast("int") + 1))
    rows = (sets.select("id", "size", F.explode(F.array(part, part + 1)).alias("part"), prefix.alias("prefix"))
            .select("id", "size", "part", F.posexplode("prefix").alias("place", "spot")))
    left, right = (sets.select(F.col("id").alias(c), F.col("spots").alias(f"spots_{c}")) for c in ("a", "b"))

    def similar(pairs: DataFrame) -> DataFrame:
        return (pairs.join(left, "a").join(right, "b")
                .where(likeness(F.col("spots_a"), F.col("spots_b"), least) >= least).select("a", "b"))

    ends = rows.groupBy("part", "spot").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    pairs = (rows.join(ends, ["part", "spot"]).select("id", F.explode(F.array("low", "high")).alias("other"))
             .where("id != other").select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())
    roots = components(similar(pairs))
    more = similar(_between_components(rows, roots, least)).checkpoint()
    if not more.isEmpty():
        roots = components(more.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    groups = sets.join(roots, sets["id"] == roots["node"], "left").select("spots", F.coalesce("root", "id").alias("copy_of"))
    return prints.join(groups, "spots", "left").select("doc_id", "copy_of")


def _constant(numbers: list[int]) -> Column:
    """An array that the optimizer evaluates once, however many numbers it has."""
    if not numbers:
        return F.array().cast("array<long>")
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<long>")


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``spots`` of each row, and ``next_text``, ``next_spots`` of the next by descending ``doc_id``.

    After the last row comes the first again; rows without an id come last.
    No task sorts all rows: ids drawn evenly from the data split them into
    shards, and each shard gets a copy of the row that follows its last one.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("doc_id", F.lit(-(1 << 63))).alias("_key"))
    keys = rows.select("_key")
    total = keys.count()
    shards = min(MAX_SHARDS, total // SHARD_ROWS + 1)
    every = max(1, total // (shards * 16))
    # Every 16th of a fine sample, in order, and the largest key, which closes the last shard.
    drawn = F.collect_set(F.when(F.pmod(F.xxhash64("_key"), F.lit(every)) == 0, F.col("_key")))
    cuts = keys.agg(F.array_distinct(F.concat(F.filter(F.sort_array(drawn), lambda _, i: i % 16 == 15),
                                              F.array(F.max("_key"))))).first()[0]
    cuts = [c for c in cuts if c is not None]
    fine, coarse = _constant(cuts), _constant(cuts[255::256])
    rows = rows.withColumn("_shard", count_below(fine, coarse, 256, F.col("_key")))
    here = F.struct(F.col("_shard").alias("shard"), F.lit(False).alias("copy"))
    above = F.struct(((F.col("_shard") + 1) % max(1, len(cuts))).alias("shard"), F.lit(True).alias("copy"))
    rows = (rows.withColumn("_at", F.explode(F.when(F.get(fine, F.col("_shard")) == F.col("_key"), F.array(here, above))
                                             .otherwise(F.array(here))))
            .select("doc_id", "text", "_key", "_at.shard", "_at.copy").repartition("shard"))
    order = Window.partitionBy("shard").orderBy("copy", F.desc("_key"), F.xxhash64("text"))
    return (with_spots(rows, {"spots": "text"})
            .withColumn("next_text", F.lead("text").over(order)).withColumn("next_spots", F.lead("spots").over(order))
            .where("not copy").select("doc_id", "text", "spots", "next_text", "next_spots"))
