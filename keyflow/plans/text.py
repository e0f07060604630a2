"""Jobs over free text lines: cleaning, filtering, routing, words and counts.

Every job first drops replayed deliveries (rows repeating a ``seq``).
Reference SQL (DuckDB) beside each job states the same result declaratively;
the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import text_or_null, upper_text, utf16_length, words
from keyflow.operators.ordered import Split, running
from keyflow.sources.logs import read_distinct

KEYWORD = "kafka"
MIN_CLEAN_LENGTH = 5
# Named branches, tested in this order; the first whose word the line contains wins.
BRANCH_WORDS = ("apache", "kafka", "streams")
UPPERCASED_BRANCH = "streams"
DEFAULT_BRANCH = "default"
PRINT_LABEL = "filtering"


def lines(spark: SparkSession, root: str, where=None) -> DataFrame:
    """Distinct text lines of the log under ``root`` (optionally only those matching ``where``)."""
    return read_distinct(spark, root, "text_lines", where)


def _kept(value):
    return value.isNotNull() & (utf16_length(value) > MIN_CLEAN_LENGTH)


# -- line jobs ---------------------------------------------------------------

def clean(df: DataFrame) -> DataFrame:
    """Non-null lines longer than five UTF-16 units, upper-cased."""
    return df.where(_kept(F.col("value"))).select("seq", "key", upper_text(F.col("value")).alias("value"))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Keep non-null lines longer than five characters and upper-case them."""
    return clean(lines(spark, root, _kept(F.col("value"))))


def line_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Records seen before and after the clean-text filter, as one row."""
    df = lines(spark, root)
    kept = _kept(F.col("value"))
    return df.agg(F.count(F.lit(1)).alias("records_in"),
                  F.count_if(F.col("value").isNull()).alias("null_values"),
                  F.count_if(kept).alias("records_out"))


def keyword_filter(spark: SparkSession, root: str) -> DataFrame:
    """Lines containing the keyword (case-sensitive substring)."""
    df = lines(spark, root, F.col("value").contains(KEYWORD))
    return df.select("seq", "key", "value")


def keyword_filter_not(spark: SparkSession, root: str) -> DataFrame:
    """The complement of ``keyword_filter``: null lines are kept."""
    df = lines(spark, root, ~F.coalesce(F.col("value").contains(KEYWORD), F.lit(False)))
    return df.select("seq", "key", "value")


def labelled_print(spark: SparkSession, root: str) -> DataFrame:
    """Keyword lines rendered as labelled console lines: '[label]: key, value'."""
    df = lines(spark, root, F.col("value").contains(KEYWORD))
    line = F.format_string(f"[{PRINT_LABEL}]: %s, %s", text_or_null(F.col("key")), F.col("value"))
    return df.select("seq", line.alias("line"))


def line_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Each line re-keyed by its own text, its UTF-16 length as the value."""
    df = lines(spark, root, F.col("value").isNotNull())
    return df.select("seq", F.col("value").alias("key"), utf16_length(F.col("value")).alias("length"))


def upper_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line upper-cased, key kept; null values stay null."""
    df = lines(spark, root)
    return df.select("seq", "key", upper_text(F.col("value")).alias("value"))


def key_value_upper(spark: SparkSession, root: str) -> DataFrame:
    """'key---value' upper-cased, missing parts written as 'null'."""
    df = lines(spark, root)
    joined = F.format_string("%s---%s", text_or_null(F.col("key")), text_or_null(F.col("value")))
    return df.select("seq", "key", upper_text(joined).alias("value"))


def rekey_by_value(spark: SparkSession, root: str) -> DataFrame:
    """Each record re-keyed by its own value."""
    df = lines(spark, root)
    return df.select("seq", F.col("value").alias("key"), "value")


# -- branching ---------------------------------------------------------------

def branch_column(value):
    """Name of the first branch whose word the value contains, else the default."""
    expr = None
    for word in BRANCH_WORDS:
        test = F.coalesce(value.contains(word), F.lit(False))
        expr = F.when(test, F.lit(word)) if expr is None else expr.when(test, F.lit(word))
    return expr.otherwise(F.lit(DEFAULT_BRANCH))


def branches(df: DataFrame) -> DataFrame:
    """Route every line to one branch; the streams branch upper-cases its lines."""
    routed = df.withColumn("branch", branch_column(F.col("value")))
    value = F.when(F.col("branch") == UPPERCASED_BRANCH, upper_text(F.col("value"))).otherwise(F.col("value"))
    return routed.select("seq", "branch", "key", value.alias("value"))


def keyword_branches(spark: SparkSession, root: str) -> DataFrame:
    """Each line with its branch among apache, kafka, streams and default."""
    return branches(lines(spark, root))


def branch_merge(spark: SparkSession, root: str) -> DataFrame:
    """Bag union of the upper-cased streams branch and the default branch."""
    routed = branches(lines(spark, root))
    streams = routed.where(F.col("branch") == UPPERCASED_BRANCH)
    default = routed.where(F.col("branch") == DEFAULT_BRANCH)
    return streams.unionByName(default).select("seq", "key", "value")


# -- words ---------------------------------------------------------------------

def word_occurrences(df: DataFrame) -> DataFrame:
    """One row per token occurrence: seq, position (0-based), key, word."""
    return df.select("seq", "key", F.posexplode(words(F.col("value"))).alias("position", "word"))


def word_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Every word re-keyed by itself with its UTF-16 length."""
    occ = word_occurrences(lines(spark, root))
    return occ.select("seq", F.col("position").cast("int").alias("position"), "word",
                      utf16_length(F.col("word")).alias("length"))


def upper_words(spark: SparkSession, root: str) -> DataFrame:
    """Every word upper-cased, keeping its line's key."""
    occ = word_occurrences(lines(spark, root))
    return occ.select("seq", F.col("position").cast("int").alias("position"), "key",
                      upper_text(F.col("word")).alias("word"))


def count_words(df: DataFrame) -> DataFrame:
    """Case-sensitive word counts (partial counts are combined before the shuffle)."""
    return (word_occurrences(df).groupBy("word")
            .agg(F.count(F.lit(1)).alias("word_count")))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Case-sensitive count of every word across all lines."""
    return count_words(lines(spark, root))


def word_count_reduce(spark: SparkSession, root: str) -> DataFrame:
    """The word count as a reduce: a one per occurrence, summed per word."""
    occ = word_occurrences(lines(spark, root))
    return occ.groupBy("word").agg(F.sum(F.lit(1).cast("long")).alias("word_count"))


def number_occurrences(df: DataFrame, split: Split | None = None) -> DataFrame:
    """Tag each word occurrence with how often that word has been seen so far.

    Occurrences are ordered by line ``seq`` then position; a frequent word is
    split across tasks by the ordered scan.
    """
    occ = word_occurrences(df).select("seq", F.col("position").cast("int").alias("position"), "word")
    numbered = running(occ, ["word"], [F.col("seq"), F.col("position")],
                       aggs={"occurrence": ("count", F.lit(1))}, split=split)
    return numbered.select("seq", "position", "word", F.col("occurrence").cast("int").alias("occurrence"))


def word_occurrence_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Every word occurrence with its running occurrence number."""
    return number_occurrences(lines(spark, root))


# -- reference SQL (DuckDB) ----------------------------------------------------

_D = "d AS (SELECT DISTINCT * FROM text_lines)"
_U16 = "(length({c}) + length(regexp_replace({c}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"
_UP = "upper(replace({c}, 'ß', 'SS'))"
_WS = "[ \\t\\n\\v\\f\\r]"
_SPLIT = (f"CASE WHEN value IS NULL THEN []::VARCHAR[] WHEN value = '' THEN [''] "
          f"WHEN regexp_replace(value, '{_WS}+$', '') = '' THEN []::VARCHAR[] "
          f"ELSE regexp_split_to_array(regexp_replace(value, '{_WS}+$', ''), '{_WS}+') END")
_OCC = (f"{_D}, t AS (SELECT seq, key, {_SPLIT} AS toks FROM d), "
        "o AS (SELECT seq, key, toks, unnest(generate_series(1, len(toks))) AS i FROM t WHERE len(toks) > 0)")

CLEAN_TEXT_SQL = (f"WITH {_D} SELECT seq, key, {_UP.format(c='value')} AS value FROM d "
                  f"WHERE value IS NOT NULL AND {_U16.format(c='value')} > 5")
LINE_METRICS_SQL = (f"WITH {_D} SELECT count(*) AS records_in, count(*) FILTER (WHERE value IS NULL) AS null_values, "
                    f"count(*) FILTER (WHERE value IS NOT NULL AND {_U16.format(c='value')} > 5) AS records_out FROM d")
KEYWORD_FILTER_SQL = f"WITH {_D} SELECT seq, key, value FROM d WHERE contains(value, 'kafka')"
KEYWORD_FILTER_NOT_SQL = (f"WITH {_D} SELECT seq, key, value FROM d "
                          "WHERE value IS NULL OR NOT contains(value, 'kafka')")
LABELLED_PRINT_SQL = (f"WITH {_D} SELECT seq, '[filtering]: ' || coalesce(key, 'null') || ', ' || value AS line "
                      "FROM d WHERE contains(value, 'kafka')")
LINE_LENGTHS_SQL = (f"WITH {_D} SELECT seq, value AS key, {_U16.format(c='value')}::INTEGER AS length "
                    "FROM d WHERE value IS NOT NULL")
UPPER_LINES_SQL = f"WITH {_D} SELECT seq, key, {_UP.format(c='value')} AS value FROM d"
KEY_VALUE_UPPER_SQL = (f"WITH {_D} SELECT seq, key, "
                       "upper(replace(coalesce(key, 'null') || '---' || coalesce(value, 'null'), 'ß', 'SS')) "
                       "AS value FROM d")
REKEY_BY_VALUE_SQL = f"WITH {_D} SELECT seq, value AS key, value FROM d"
_BRANCH = ("CASE WHEN contains(value, 'apache') THEN 'apache' WHEN contains(value, 'kafka') THEN 'kafka' "
           "WHEN contains(value, 'streams') THEN 'streams' ELSE 'default' END")
KEYWORD_BRANCHES_SQL = (f"WITH {_D}, b AS (SELECT seq, key, value, {_BRANCH} AS branch FROM d) "
                        f"SELECT seq, branch, key, CASE WHEN branch = 'streams' THEN {_UP.format(c='value')} "
                        "ELSE value END AS value FROM b")
BRANCH_MERGE_SQL = (f"WITH {_D}, b AS (SELECT seq, key, value, {_BRANCH} AS branch FROM d) "
                    f"SELECT seq, key, {_UP.format(c='value')} AS value FROM b WHERE branch = 'streams' "
                    "UNION ALL SELECT seq, key, value FROM b WHERE branch = 'default'")
WORD_LENGTHS_SQL = (f"WITH {_OCC} SELECT seq, (i - 1)::INTEGER AS position, toks[i] AS word, "
                    f"{_U16.format(c='toks[i]')}::INTEGER AS length FROM o")
UPPER_WORDS_SQL = (f"WITH {_OCC} SELECT seq, (i - 1)::INTEGER AS position, key, "
                   f"{_UP.format(c='toks[i]')} AS word FROM o")
WORD_COUNT_SQL = f"WITH {_OCC} SELECT toks[i] AS word, count(*) AS word_count FROM o GROUP BY 1"
WORD_COUNT_REDUCE_SQL = WORD_COUNT_SQL
WORD_OCCURRENCE_NUMBERS_SQL = (
    f"WITH {_OCC} SELECT seq, (i - 1)::INTEGER AS position, toks[i] AS word, "
    "(row_number() OVER (PARTITION BY toks[i] ORDER BY seq, i))::INTEGER AS occurrence FROM o")
