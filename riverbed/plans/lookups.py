"""Event enrichment through an external key service.

The service maps a member id v to 'key-' followed by v mod 10, the remainder
taking the sign of v (so -1 gives 'key--1'). Calls overlap inside each task
(at most 20 in flight, 10 s timeout) and a failed call fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riverbed.operators.lookup import MAX_IN_FLIGHT, TIMEOUT_S, async_lookup
from riverbed.operators.ordered import global_rank
from riverbed.session import use_utc
from riverbed.sources.tables import read_table


def member_key(value) -> str | None:
    """The key service: 'key-' + remainder of value by 10 with the sign of value."""
    if value is None:
        return None
    v = int(value)
    r = abs(v) % 10
    return f"key-{-r if v < 0 else r}"


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return (read_table(spark, data_dir, "member_events")
            .where(F.col("member_id").isNotNull()).select("event_id", "member_id"))


def enrich_keys(events: DataFrame, lookup=member_key, ordered: bool = True,
                max_in_flight: int = MAX_IN_FLIGHT, timeout_s: float = TIMEOUT_S) -> DataFrame:
    return async_lookup(events, "member_id", lookup, "lookup_key", StringType(),
                        max_in_flight=max_in_flight, timeout_s=timeout_s, ordered=ordered)


def member_key_enrich_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its looked-up key and input position, leaving in input order.

    The position is a distributed rank over event_id, which leaves the rows in
    that order, and ordered lookups keep it.
    """
    events = global_rank(_events(spark, data_dir), "event_id", "position")
    return enrich_keys(events, ordered=True).select("event_id", "member_id", "lookup_key", "position")


def member_key_enrich_unordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its looked-up key; rows leave as calls finish."""
    return enrich_keys(_events(spark, data_dir), ordered=False).select("event_id", "member_id", "lookup_key")


def key_counts(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("lookup_key").agg(F.count(F.lit(1)).alias("n"))


def async_key_lookup_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per looked-up key."""
    return key_counts(enrich_keys(_events(spark, data_dir), ordered=False))


# ---------------------------------------------------------------- the results stated in SQL (DuckDB)
# DuckDB's % keeps the sign of the dividend, like the key service.

ENRICH_UNORDERED_SQL = """
SELECT event_id, member_id, 'key-' || CAST(member_id % 10 AS VARCHAR) AS lookup_key
FROM member_events WHERE member_id IS NOT NULL"""

ENRICH_ORDERED_SQL = """
SELECT event_id, member_id, 'key-' || CAST(member_id % 10 AS VARCHAR) AS lookup_key,
       rank() OVER (ORDER BY event_id) - 1 AS position
FROM member_events WHERE member_id IS NOT NULL"""

KEY_COUNTS_SQL = """
SELECT 'key-' || CAST(member_id % 10 AS VARCHAR) AS lookup_key, count(*) AS n
FROM member_events WHERE member_id IS NOT NULL GROUP BY 1"""
