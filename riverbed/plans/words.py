"""Word counting over arriving text lines.

Tokens: the line lower-cased, then maximal runs of ASCII letters, digits and
'_'; every other character separates. Null and blank lines give no tokens.
Windows are tumbling and epoch-aligned on the line's arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.functions.text import not_blank, word_tokens
from riverbed.functions.times import hour_bucket
from riverbed.session import use_utc
from riverbed.sources.tables import read_table

LONG_WORD = 5
REJECT_PREFIX = "rejected:"


def tokens(lines: DataFrame, time_col: str = "arrived_at") -> DataFrame:
    """One row per token occurrence: line_id (where lines have one), time, position in line, word."""
    ids = [c for c in lines.columns if c == "line_id"]
    return (lines.where(not_blank(F.col("line")))
            .select(*ids, time_col, F.posexplode(word_tokens(F.col("line"))).alias("position", "word")))


def window_counts(toks: DataFrame, seconds: int, time_col: str = "arrived_at") -> DataFrame:
    """Occurrences per (tumbling window, word)."""
    return (toks.groupBy(F.window(time_col, f"{seconds} seconds").alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "word", "count"))


def routed(toks: DataFrame, max_len: int = LONG_WORD) -> DataFrame:
    """Tag each token with its output: 'main' for short words, 'side' for long ones."""
    return toks.withColumn("route", F.when(F.length("word") > max_len, F.lit("side")).otherwise(F.lit("main")))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "verse_lines")


def verse_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token occurrence with its line, arrival time and place in the line."""
    return tokens(_lines(spark, data_dir)).select(
        "line_id", "arrived_at", F.col("position").cast("int").alias("position"), "word")


def windowed_word_count(spark: SparkSession, data_dir: str, seconds: int = 30) -> DataFrame:
    """Words per 30-second arrival window."""
    return window_counts(tokens(_lines(spark, data_dir)), seconds)


def word_count_gzip_export(spark: SparkSession, data_dir: str, seconds: int = 30) -> DataFrame:
    """Windowed counts rendered as 'word count' lines, for gzip text export."""
    counts = window_counts(tokens(_lines(spark, data_dir)), seconds)
    return counts.select(F.concat_ws(" ", "word", F.col("count").cast("string")).alias("line"))


def word_count_hourly_folders(spark: SparkSession, data_dir: str, seconds: int = 30) -> DataFrame:
    """Windowed counts as 'word<TAB>count' lines with the hour folder of the window."""
    counts = window_counts(tokens(_lines(spark, data_dir)), seconds)
    return counts.select(hour_bucket(F.col("window_start")).alias("bucket"),
                         F.concat_ws("\t", "word", F.col("count").cast("string")).alias("line"))


def short_word_window_count(spark: SparkSession, data_dir: str, seconds: int = 5) -> DataFrame:
    """Short words per 5-second arrival window; long words leave by the side output."""
    toks = routed(tokens(_lines(spark, data_dir)))
    return window_counts(toks.where(F.col("route") == "main"), seconds)


def long_word_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each long word occurrence as a 'rejected:' entry."""
    toks = routed(tokens(_lines(spark, data_dir)))
    return toks.where(F.col("route") == "side").select(
        F.concat(F.lit(REJECT_PREFIX), "word").alias("value"))


def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over all lines."""
    return (tokens(_lines(spark, data_dir)).groupBy("word")
            .agg(F.count(F.lit(1)).alias("count")))


def keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k words of each file that set it apart: frequent there, and found in few files.

    The score is occurrences x ln(files / files with the word); words of all files are left out.
    """
    counted = (lines.where(not_blank(F.col("line"))).select("file_name", F.explode(word_tokens(F.col("line"))).alias("word"))
               .groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("occurrences")))
    spread = counted.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    all_files = counted.agg(F.count_distinct("file_name")).scalar()
    scored = (counted.join(spread, "word").withColumn("_all", all_files).where(F.col("files") < F.col("_all"))
              .withColumn("score", F.col("occurrences") * F.log(F.col("_all") / F.col("files"))))
    rank = F.row_number().over(Window.partitionBy("file_name").orderBy(F.desc(F.round("score", 6)), "word"))
    return (scored.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("file_name", "rank", "word", "occurrences", "files", "score"))


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that set each text file apart from the others."""
    return keywords(_lines(spark, data_dir))


def top_words(toks: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent words with their counts.

    Counts are exact, which is within any estimate's error: the hash aggregate
    combines map-side and spills, so no task holds more than its share of the
    vocabulary, and the top-k keeps k rows per partition before the final merge.
    """
    counts = toks.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), "word").limit(k)


def top_words_approx(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The 100 most frequent words over all lines."""
    return top_words(tokens(_lines(spark, data_dir)), k)


# ---------------------------------------------------------------- the results stated in SQL (DuckDB)

_TOKENS_SQL = r"""
WITH t AS (
  SELECT line_id, arrived_at,
         unnest(regexp_extract_all(lower(line), '[a-z0-9_]+')) AS word,
         unnest(range(len(regexp_extract_all(lower(line), '[a-z0-9_]+')))) AS position
  FROM verse_lines WHERE regexp_matches(line, '\S')
)"""


def _window_sql(seconds: int, where: str = "TRUE") -> str:
    us = seconds * 1_000_000
    return _TOKENS_SQL + f"""
, w AS (
  SELECT make_timestamp((epoch_us(arrived_at) // {us}) * {us}) AS window_start,
         make_timestamp((epoch_us(arrived_at) // {us}) * {us} + {us}) AS window_end,
         word, count(*) AS count
  FROM t WHERE {where} GROUP BY ALL
)"""


VERSE_TOKENS_SQL = _TOKENS_SQL + " SELECT line_id, arrived_at, CAST(position AS INTEGER), word FROM t"

WINDOWED_WORD_COUNT_SQL = _window_sql(30) + " SELECT * FROM w"

WORD_COUNT_GZIP_SQL = _window_sql(30) + " SELECT word || ' ' || CAST(count AS VARCHAR) AS line FROM w"

WORD_COUNT_HOURLY_SQL = _window_sql(30) + """
SELECT strftime(window_start, '%Y-%m-%d--%H') AS bucket, word || chr(9) || CAST(count AS VARCHAR) AS line FROM w"""

SHORT_WORD_WINDOW_SQL = _window_sql(5, "length(word) <= 5") + " SELECT * FROM w"

LONG_WORD_SIDE_SQL = _TOKENS_SQL + " SELECT 'rejected:' || word AS value FROM t WHERE length(word) > 5"

WORD_TOTALS_SQL = _TOKENS_SQL + " SELECT word, count(*) AS count FROM t GROUP BY word"

TOP_WORDS_SQL = _TOKENS_SQL + """
SELECT word, count(*) AS count FROM t GROUP BY word ORDER BY count DESC, word LIMIT 100"""

FILE_KEYWORDS_SQL = """
WITH t AS (SELECT file_name, unnest(regexp_extract_all(lower(line), '[a-z0-9_]+')) AS word FROM verse_lines),
c AS (SELECT file_name, word, count(*) AS occurrences FROM t GROUP BY ALL),
s AS (SELECT *, count(*) OVER (PARTITION BY word) AS files, (SELECT count(DISTINCT file_name) FROM c) AS n FROM c),
r AS (SELECT *, occurrences * ln(n / files) AS score FROM s WHERE files < n)
SELECT * FROM (SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY round(score, 6) DESC, word) AS INTEGER) AS rank,
                      word, occurrences, files, score FROM r) WHERE rank <= 10"""
