"""Streaming jobs run over a data folder until all that has arrived is read, and what they leave.

Each function reads its tables as file streams, keeps offsets, state and outputs in a new folder on
shared storage, and returns the result as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.plans.shop import shoppers
from riverbed.session import use_utc, work_folder
from riverbed.sources.tables import table_path
from riverbed.streaming import jobs, shop
from riverbed.streaming.sources import VERSE_SCHEMA, keyed_topic_stream, parquet_stream, with_time_mode


def _folder(spark: SparkSession) -> str:
    use_utc(spark)
    return work_folder(spark)


def _shop_topics(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [keyed_topic_stream(spark, table_path(data_dir, name)) for name in ("shopper_log", "goods_log", "purchase_log")]


def purchase_enrichment_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its shopper and item as they stood when it arrived, while all three topics stream."""
    folder = _folder(spark)
    shop.purchases_at_arrival(spark, *_shop_topics(spark, data_dir), f"{folder}/state", f"{folder}/checkpoint").awaitTermination()
    return shop.enriched_purchases(spark, f"{folder}/state")


def local_spend_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last total published per shopper gender while orders, users and items stream in."""
    folder = _folder(spark)
    shop.local_spend_changelog(spark, *_shop_topics(spark, data_dir), f"{folder}/state", f"{folder}/checkpoint").awaitTermination()
    return shop.spend_totals(spark, f"{folder}/state").select("gender", F.col("amount").cast("string").alias("total"))


def shopper_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current shopper profiles, kept as state while the users topic streams."""
    folder = _folder(spark)
    stream = keyed_topic_stream(spark, table_path(data_dir, "shopper_log"))
    jobs.changelog_updates(stream, f"{folder}/changes", f"{folder}/checkpoint").awaitTermination()
    return shoppers(spark.read.parquet(f"{folder}/changes"))


def short_word_side_output_stream(spark: SparkSession, data_dir: str, time_mode: str = "event") -> DataFrame:
    """Short words counted per 5 s window and long words reported, from one pass over streamed lines."""
    folder = _folder(spark)
    lines = with_time_mode(parquet_stream(spark, table_path(data_dir, "verse_lines"), VERSE_SCHEMA), time_mode)
    jobs.short_words_with_side_output(lines, f"{folder}/words", f"{folder}/checkpoint").awaitTermination()
    counts = jobs.short_word_totals(spark, f"{folder}/words")
    rejected = spark.read.parquet(f"{folder}/words/side")
    return (counts.select(F.lit("count").alias("route"), "window_start", "window_end", F.col("word").alias("value"), "count")
            .unionByName(rejected.select(F.lit("rejected").alias("route"), "value"), allowMissingColumns=True))


def word_count_stream_closed_windows(spark: SparkSession, data_dir: str, delay: str = "10 minutes") -> DataFrame:
    """Words per 30 s window of streamed lines, each window once, when the watermark has closed it."""
    folder = _folder(spark)
    lines = parquet_stream(spark, table_path(data_dir, "verse_lines"), VERSE_SCHEMA)
    windows = jobs.word_window_counts(lines, delay=delay)
    jobs.append_windows(windows, f"{folder}/windows", f"{folder}/checkpoint").awaitTermination()
    return spark.read.schema(windows.schema).parquet(f"{folder}/windows")


# ---------------------------------------------------------------- the results stated in SQL (DuckDB)

_CHANGES_SQL = """
SELECT rec_key, rec_offset, rec_time, CASE WHEN json_type(try_cast(rec_value AS JSON)) = 'OBJECT' THEN rec_value::JSON END AS v
FROM {0} WHERE rec_key IS NOT NULL
  AND (coalesce(rec_value, '') = '' OR json_type(try_cast(rec_value AS JSON)) = 'OBJECT')"""

PURCHASE_AT_ARRIVAL_SQL = f"""
WITH users AS ({_CHANGES_SQL.format("shopper_log")}), items AS ({_CHANGES_SQL.format("goods_log")}),
orders AS (
  SELECT rec_offset, rec_time, rec_key AS user_name, rec_value::JSON ->> 'itemName' AS item_name,
         CASE WHEN regexp_full_match(rec_value::JSON ->> 'quantity', '[+-]?[0-9]+')
              THEN try_cast(rec_value::JSON ->> 'quantity' AS INTEGER) END AS quantity
  FROM purchase_log WHERE json_type(try_cast(rec_value AS JSON)) = 'OBJECT'),
shopper AS (SELECT o.rec_offset, arg_max(u, (u.rec_time, u.rec_offset)) AS u FROM orders o
            JOIN users u ON u.rec_key = o.user_name AND u.rec_time <= o.rec_time GROUP BY 1),
item AS (SELECT o.rec_offset, arg_max(i, (i.rec_time, i.rec_offset)) AS i FROM orders o
         JOIN items i ON i.rec_key = o.item_name AND i.rec_time <= o.rec_time GROUP BY 1),
found AS (
  SELECT o.rec_offset, user_name, item_name, quantity,
         CASE WHEN u.v IS NOT NULL THEN u.rec_offset END AS shopper_offset, u.v ->> 'address' AS user_address,
         u.v ->> 'gender' AS gender,
         CASE WHEN regexp_full_match(u.v ->> 'age', '[+-]?[0-9]+') THEN try_cast(u.v ->> 'age' AS INTEGER) END AS age,
         CASE WHEN i.v IS NOT NULL THEN i.rec_offset END AS item_offset, i.v ->> 'address' AS item_address,
         try_cast(i.v ->> 'price' AS DECIMAL(18,2)) AS price
  FROM orders o LEFT JOIN shopper USING (rec_offset) LEFT JOIN item USING (rec_offset))
SELECT *, CAST(price * quantity AS DECIMAL(29,2)) AS amount FROM found"""

CLOSED_WINDOWS_SQL = """
WITH w AS (
  SELECT make_timestamp((epoch_us(arrived_at) // 30000000) * 30000000) AS window_start,
         unnest(regexp_extract_all(lower(line), '[a-z0-9_]+')) AS word
  FROM verse_lines
)
SELECT window_start, window_start + INTERVAL 30 SECONDS AS window_end, word, count(*) AS count FROM w
WHERE window_start + INTERVAL 30 SECONDS <= (SELECT max(arrived_at)::TIMESTAMP - INTERVAL 10 MINUTES FROM verse_lines)
GROUP BY ALL"""
