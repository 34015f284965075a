"""Time parsing for producer records. All text times are UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
BUCKET_FORMAT = "yyyy-MM-dd--HH"
# The end of the year 9999.
MOST_MILLIS = 253_402_300_799_999


def millis_time(millis: Column) -> Column:
    """Epoch milliseconds to a timestamp; null beyond what a timestamp can hold."""
    return F.timestamp_millis(F.when(F.abs(millis) <= MOST_MILLIS, millis))


def epoch_or_text_time(text: Column) -> Column:
    """Digits are epoch milliseconds; otherwise 'yyyy-MM-dd HH:mm:ss' UTC; else null."""
    return (F.when(text.rlike(r"^[0-9]+$"),
                   millis_time(text.try_cast("bigint")))
            .otherwise(F.try_to_timestamp(text, F.lit(TEXT_TIME_FORMAT))))


def millis_of_nanos(ns: Column) -> Column:
    """Integer division of epoch nanoseconds by 10^6, exact in decimal arithmetic."""
    return F.floor(ns.cast("decimal(20,0)") / F.lit(1_000_000)).cast("bigint")


def hour_bucket(ts: Column) -> Column:
    """Folder name of the hour holding ts, e.g. 2026-03-02--14."""
    return F.date_format(ts, BUCKET_FORMAT)
