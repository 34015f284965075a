"""Relational sources over JDBC.

Reads run in parallel key ranges (``partitionColumn`` with bounds) and push
the filters into the database query. A database driver jar for the target
database must be on the classpath.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession


def read_key_ranges(spark: SparkSession, url: str, table: str, column: str,
                    lower: int, upper: int, num_partitions: int,
                    properties: dict | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read a table in ``num_partitions`` parallel ranges of an integer column."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=props)


def login_range_query(table: str, start: str, end: str, event: str = "login") -> str:
    """Date-bounded subquery for the event table; the database does the filtering.

    ``start`` and ``end`` are ISO dates; the range is [start, end) at 00:00 UTC.
    """
    for value in (start, end):
        if len(value) != 10 or value[4] != "-" or value[7] != "-" or not value.replace("-", "").isdigit():
            raise ValueError(f"expected a yyyy-MM-dd date, got {value!r}")
    if not event.isidentifier():
        raise ValueError(f"unexpected event name {event!r}")
    return (f"(SELECT event_id, event_date, member_id, event_time FROM {table} "
            f"WHERE event_time >= TIMESTAMP '{start} 00:00:00' AND event_time < TIMESTAMP '{end} 00:00:00' "
            f"AND event_kind = '{event}' AND member_id IS NOT NULL AND member_id <> -1) logins")


def day_conditions(column: str, start: str, end: str) -> list[str]:
    """One condition per UTC day of [start, end) on a timestamp column."""
    first, last = date.fromisoformat(start), date.fromisoformat(end)
    days = [first + timedelta(days=n) for n in range((last - first).days)]
    return [f"{column} >= TIMESTAMP '{day} 00:00:00' AND {column} < TIMESTAMP '{day + timedelta(days=1)} 00:00:00'"
            for day in days]


def read_query(spark: SparkSession, url: str, query: str, properties: dict | None = None,
               fetch_size: int = 10_000, conditions: list[str] | None = None) -> DataFrame:
    """Read a query; with ``conditions``, each one's rows through a connection of its own."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    return spark.read.jdbc(url, query, predicates=conditions or None, properties=props)
