"""Comma-separated producer files: no header, no quoting.

A line is blank when empty or white space only; blank lines are dropped. Other
lines are split on commas, each field is trimmed and trailing empty fields are
dropped, so ``a, b, c, d,`` has four fields. Each feed then checks its own
field types; a line is either parsed or rejected with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.functions.text import not_blank
from riverbed.functions.times import TEXT_TIME_FORMAT, millis_time

INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
DIGITS = r"^[0-9]+$"
TEXT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def split_fields(line: Column) -> Column:
    """Trimmed fields of a line, trailing empty fields removed."""
    body = F.regexp_replace(line, r"[\s,]+$", "")
    return F.transform(F.split(body, ","), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))


def order_time(text: Column) -> Column:
    return (F.when(text.rlike(DIGITS), millis_time(text.try_cast("bigint")))
            .when(text.rlike(TEXT_TIME), F.try_to_timestamp(text, F.lit(TEXT_TIME_FORMAT))))


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Classify every non-blank line of every feed in one pass.

    Adds ``f`` (fields), ``valid`` and ``reason`` ('field_count' or 'bad_value',
    null when valid), plus typed columns used by the parsers.
    """
    f = F.col("f")
    feed = F.col("feed")
    users_ok = F.get(f, 3).rlike(INTEGER) & F.get(f, 3).try_cast("int").isNotNull()
    items_ok = F.get(f, 3).rlike(DECIMAL) & F.get(f, 3).try_cast("decimal(18,2)").isNotNull()
    orders_ok = ((F.get(f, 1) != "") & order_time(F.get(f, 2)).isNotNull()
                 & F.get(f, 3).rlike(INTEGER) & F.get(f, 3).try_cast("int").isNotNull())
    typed_ok = (F.when(feed == "users", users_ok)
                .when(feed == "items", items_ok)
                .when(feed == "orders", orders_ok)
                .otherwise(F.lit(False)))
    parsed = (lines.where(not_blank(F.col("line")))
              .withColumn("f", split_fields(F.col("line")))
              .withColumn("_count_ok", F.size("f") == 4))
    valid = F.col("_count_ok") & (F.get(f, 0) != "") & F.coalesce(typed_ok, F.lit(False))
    return (parsed.withColumn("valid", valid)
            .withColumn("reason", F.when(~F.col("_count_ok"), F.lit("field_count"))
                        .when(~F.col("valid"), F.lit("bad_value")))
            .drop("_count_ok"))


def users_rows(classified: DataFrame) -> DataFrame:
    f = F.col("f")
    return classified.where((F.col("feed") == "users") & F.col("valid")).select(
        "line_id", F.get(f, 0).alias("user_name"), F.get(f, 1).alias("address"), F.get(f, 2).alias("gender"),
        F.get(f, 3).try_cast("int").alias("age"))


def items_rows(classified: DataFrame) -> DataFrame:
    f = F.col("f")
    return classified.where((F.col("feed") == "items") & F.col("valid")).select(
        "line_id", F.get(f, 0).alias("item_name"), F.get(f, 1).alias("address"), F.get(f, 2).alias("kind"),
        F.get(f, 3).try_cast("decimal(18,2)").alias("price"))


def orders_rows(classified: DataFrame) -> DataFrame:
    f = F.col("f")
    return classified.where((F.col("feed") == "orders") & F.col("valid")).select(
        "line_id", F.get(f, 0).alias("user_name"), F.get(f, 1).alias("item_name"),
        order_time(F.get(f, 2)).alias("transaction_time"), F.get(f, 3).try_cast("int").alias("quantity"))


def rejected_rows(classified: DataFrame) -> DataFrame:
    return classified.where(~F.col("valid")).select("line_id", "feed", "line", "reason")
