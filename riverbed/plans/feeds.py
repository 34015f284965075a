"""Producer files to typed rows and keyed topic records.

The raw users, items and orders files arrive as lines tagged with their feed.
Every non-blank line ends in exactly one place: its feed's parsed rows or the
quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.hashing import key_partition
from riverbed.session import use_utc
from riverbed.sources.delimited import (items_rows, order_time, orders_rows, parse_feed_lines,
                                        rejected_rows, users_rows)
from riverbed.sources.tables import read_table


def _classified(spark: SparkSession, data_dir: str, feed: str | None = None) -> DataFrame:
    use_utc(spark)
    lines = read_table(spark, data_dir, "feed_lines")
    if feed:
        lines = lines.where(F.col("feed") == feed)
    return parse_feed_lines(lines)


def feed_users_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed lines of the users file as typed shopper rows."""
    return users_rows(_classified(spark, data_dir, "users"))


def feed_items_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed lines of the items file as typed item rows, price in cents."""
    return items_rows(_classified(spark, data_dir, "items"))


def feed_orders_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed lines of the orders file; epoch-ms and text times both accepted."""
    return orders_rows(_classified(spark, data_dir, "orders"))


def feed_lines_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank lines that fail their feed's format, with the reason."""
    return rejected_rows(_classified(spark, data_dir))


def keyed_records(classified: DataFrame, num_partitions: int = 4) -> DataFrame:
    """Valid lines as topic records: key = first field, JSON value with typed fields.

    One projection over the classified lines, so the file is scanned once for all feeds.
    """
    f = F.col("f")
    first, second, third, fourth = (F.get(f, i) for i in range(4))
    feed = F.col("feed")
    value = (F.when(feed == "users", F.to_json(F.struct(
                first.alias("name"), second.alias("address"), third.alias("gender"),
                fourth.try_cast("int").alias("age"))))
             .when(feed == "items", F.to_json(F.struct(
                first.alias("itemName"), second.alias("address"), third.alias("type"),
                fourth.try_cast("decimal(18,2)").alias("price"))))
             .when(feed == "orders", F.to_json(F.struct(
                first.alias("userName"), second.alias("itemName"),
                F.unix_millis(order_time(third)).alias("transactionDate"),
                fourth.try_cast("int").alias("quantity")))))
    return (classified.where(F.col("valid"))
            .select("line_id", feed.alias("topic"), first.alias("rec_key"),
                    key_partition(first, num_partitions).alias("partition"),
                    value.alias("value")))


def feed_lines_publish_keyed(spark: SparkSession, data_dir: str, num_partitions: int = 4) -> DataFrame:
    """Every valid producer line as a keyed JSON record for its feed's topic."""
    return keyed_records(_classified(spark, data_dir), num_partitions)


# ---------------------------------------------------------------- the results stated in SQL (DuckDB)

_CLASSIFIED_SQL = r"""
WITH c AS (
  SELECT line_id, feed, line,
         list_transform(string_split(regexp_replace(line, '[\s,]+$', ''), ','),
                        lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f
  FROM feed_lines WHERE regexp_matches(line, '\S')
), v AS (
  SELECT *, len(f) = 4 AS count_ok,
         len(f) = 4 AND f[1] <> '' AND COALESCE(CASE feed
           WHEN 'users' THEN regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
           WHEN 'items' THEN regexp_full_match(f[4], '[+-]?[0-9]+(\.[0-9]+)?')
                             AND TRY_CAST(f[4] AS DECIMAL(18,2)) IS NOT NULL
           WHEN 'orders' THEN f[2] <> ''
                AND (regexp_full_match(f[3], '[0-9]+')
                     OR (regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                         AND try_strptime(f[3], '%Y-%m-%d %H:%M:%S') IS NOT NULL))
                AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
           ELSE false END, false) AS valid
  FROM c
)"""

FEED_USERS_SQL = _CLASSIFIED_SQL + """
SELECT line_id, f[1] AS user_name, f[2] AS address, f[3] AS gender, CAST(f[4] AS INTEGER) AS age
FROM v WHERE feed = 'users' AND valid
"""

FEED_ITEMS_SQL = _CLASSIFIED_SQL + """
SELECT line_id, f[1] AS item_name, f[2] AS address, f[3] AS kind, CAST(f[4] AS DECIMAL(18,2)) AS price
FROM v WHERE feed = 'items' AND valid
"""

FEED_ORDERS_SQL = _CLASSIFIED_SQL + """
SELECT line_id, f[1] AS user_name, f[2] AS item_name,
       CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN epoch_ms(CAST(f[3] AS BIGINT))
            ELSE strptime(f[3], '%Y-%m-%d %H:%M:%S') END AS transaction_time,
       CAST(f[4] AS INTEGER) AS quantity
FROM v WHERE feed = 'orders' AND valid
"""

FEED_REJECTS_SQL = _CLASSIFIED_SQL + """
SELECT line_id, feed, line, CASE WHEN NOT count_ok THEN 'field_count' ELSE 'bad_value' END AS reason
FROM v WHERE NOT valid
"""


def _publish_sql() -> str:
    from riverbed.plans.shop import _java_hash_sql
    return _CLASSIFIED_SQL + f"""
SELECT line_id, feed AS topic, f[1] AS rec_key,
       CAST(({_java_hash_sql("f[1]")}) % 2147483648 % 4 AS INTEGER) AS partition,
       CAST(CASE feed
         WHEN 'users' THEN json_object('name', f[1], 'address', f[2], 'gender', f[3], 'age', CAST(f[4] AS INTEGER))
         WHEN 'items' THEN json_object('itemName', f[1], 'address', f[2], 'type', f[3],
                                       'price', CAST(f[4] AS DECIMAL(18,2)))
         ELSE json_object('userName', f[1], 'itemName', f[2],
                          'transactionDate', CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN CAST(f[3] AS BIGINT)
                                                  ELSE epoch_ms(strptime(f[3], '%Y-%m-%d %H:%M:%S')) END,
                          'quantity', CAST(f[4] AS INTEGER)) END AS VARCHAR) AS value
FROM v WHERE valid
"""


PUBLISH_KEYED_SQL = _publish_sql()
