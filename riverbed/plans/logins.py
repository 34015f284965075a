"""Member login jobs over the relational event table.

A login row has event kind exactly 'login' (case and spaces count) and a
member id that is neither null nor the sentinel -1. Date ranges are cut to
whole UTC days and are half-open: [start, end).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.session import use_utc
from riverbed.sinks.tables import upsert
from riverbed.sources.tables import read_table

DEFAULT_START = "2026-03-01"
DEFAULT_END = "2026-04-01"
SENTINEL_MEMBER = -1
# Base-2 logarithm of the ids that the distinct-count sketch of a day keeps.
SKETCH_SIZE = 14


def day_start(value) -> dt.datetime:
    """Cut a date, datetime or ISO text to 00:00 UTC of its day."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        value = value.date()
    return dt.datetime(value.year, value.month, value.day)


def is_login(kind: str = "login") -> Column:
    member = F.col("member_id")
    return (F.col("event_kind") == kind) & member.isNotNull() & (member != SENTINEL_MEMBER)


def in_range(start, end) -> Column:
    lo = F.lit(day_start(start).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    hi = F.lit(day_start(end).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    return (F.col("event_time") >= lo) & (F.col("event_time") < hi)


def login_events(events: DataFrame, start, end) -> DataFrame:
    """Login rows of [start, end); the filters reach the parquet scan."""
    return (events.where(in_range(start, end) & is_login())
            .select("event_id", "event_date", "member_id", "event_time"))


def member_pairs(logins: DataFrame) -> DataFrame:
    """Distinct (date, member) pairs. The partial aggregate removes repeats map-side,
    so a member with a large share of rows sends one row per day and task."""
    return logins.select(F.col("event_date").alias("date"), "member_id").distinct()


def member_lists(pairs: DataFrame, sep: str = ",") -> DataFrame:
    """One text per day: the day's member ids ascending, joined by ``sep``.

    The list is the result itself, so its size is the day's member count; the
    pairs form is the row-per-member equivalent.
    """
    return pairs.groupBy("date").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("member_id")),
                                 lambda m: m.cast("string")), sep).alias("dist_mem"))


def daily_members(events: DataFrame, start, end) -> DataFrame:
    return member_lists(member_pairs(login_events(events, start, end)))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "member_events")


def login_events_range_scan(spark: SparkSession, data_dir: str,
                            start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Login events of a date range without sentinel or missing member ids."""
    return login_events(_events(spark, data_dir), start, end)


def read_login_events_jdbc(spark: SparkSession, url: str, table: str, start=DEFAULT_START,
                           end=DEFAULT_END, properties: dict | None = None) -> DataFrame:
    """Login events of [start, end) from a relational event table: the time range and
    the event filter run inside the database query, each day is read in parallel and
    rows arrive 10,000 per fetch."""
    from riverbed.sources.jdbc import day_conditions, login_range_query, read_query
    days = day_start(start).date().isoformat(), day_start(end).date().isoformat()
    return read_query(spark, url, login_range_query(table, *days), properties,
                      conditions=day_conditions("event_time", *days))


def daily_login_members(spark: SparkSession, data_dir: str,
                        start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per day of the range, the distinct members who logged in as one text."""
    return daily_members(_events(spark, data_dir), start, end)


def daily_login_member_pairs(spark: SparkSession, data_dir: str,
                             start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Distinct (day, member) login pairs of a date range."""
    return member_pairs(login_events(_events(spark, data_dir), start, end))


def daily_members_merge(spark: SparkSession, data_dir: str,
                        old_range=("2026-03-02", "2026-03-16"),
                        new_range=("2026-03-10", "2026-03-24")) -> DataFrame:
    """Upsert the daily members of a newer range into those of an older one."""
    events = _events(spark, data_dir)
    old = daily_members(events, *old_range)
    new = daily_members(events, *new_range)
    return upsert(old, new, ["date"])


def member_count_estimates(events: DataFrame) -> DataFrame:
    """Distinct members per day from one sketch per day, whose size is fixed: exact up
    to some ten thousand members, within about one percent beyond."""
    return (events.where(is_login()).groupBy("event_date")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("member_id", SKETCH_SIZE)).alias("members")))


def daily_member_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct members logging in per day, over the whole table."""
    return member_count_estimates(_events(spark, data_dir))


def retention(logins: DataFrame) -> DataFrame:
    """Members of each first-login day who logged in so many days after it.

    A member's login days are gathered once per member, at most one value for each day of the range.
    """
    days = logins.groupBy("member_id").agg(F.collect_set(F.to_date("event_time")).alias("days"))
    cohort = F.array_min("days")
    counts = (days.select(cohort.alias("cohort_date"), F.explode("days").alias("day"))
              .groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("day_number"))
              .agg(F.count(F.lit(1)).alias("members")))
    first_day = F.max(F.when(F.col("day_number") == 0, F.col("members")))
    return counts.withColumn("cohort_size", first_day.over(Window.partitionBy("cohort_date")))


def member_login_retention(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """How many members come back on each day after their first login of a date range."""
    return retention(login_events(_events(spark, data_dir), start, end))


def sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Visits of each member: events that follow each other by at most ``gap_seconds``.

    Two events in one slot of the gap's length are always in the same visit. So events are first summed
    up per member and slot, by a partial aggregate, and only these few rows of a member are put in order.
    """
    gap = gap_seconds * 1_000_000
    member = F.col("member_id")
    slots = (events.where(member.isNotNull() & (member != SENTINEL_MEMBER)).dropDuplicates(["event_id"])
             .groupBy("member_id", F.floor(F.unix_micros("event_time") / gap).alias("slot"))
             .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("events"),
                  F.count_if(F.coalesce(F.col("event_kind") == "pay", F.lit(False))).alias("payments")))
    in_order = Window.partitionBy("member_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    visits = slots.withColumn("starts", F.when(pause > gap, 1).otherwise(0)).withColumn("visit", F.sum("starts").over(in_order))
    return (visits.groupBy("member_id", "visit")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("events").alias("events"),
                 F.sum("payments").alias("payments")).drop("visit"))


def member_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """How long each visit of a member lasted, and how many payments it led to."""
    return sessions(_events(spark, data_dir), gap_seconds)


# ---------------------------------------------------------------- the results stated in SQL (DuckDB)

def _logins_sql(start: str, end: str) -> str:
    return f"""
    SELECT event_id, event_date, member_id, event_time FROM member_events
    WHERE event_time >= TIMESTAMPTZ '{start} 00:00:00+00' AND event_time < TIMESTAMPTZ '{end} 00:00:00+00'
      AND event_kind = 'login' AND member_id IS NOT NULL AND member_id <> -1"""


def _lists_sql(start: str, end: str) -> str:
    return f"""
    SELECT event_date AS date, string_agg(CAST(member_id AS VARCHAR), ',' ORDER BY member_id) AS dist_mem
    FROM (SELECT DISTINCT event_date, member_id FROM ({_logins_sql(start, end)})) GROUP BY event_date"""


LOGIN_RANGE_SQL = _logins_sql(DEFAULT_START, DEFAULT_END)

DAILY_MEMBERS_SQL = _lists_sql(DEFAULT_START, DEFAULT_END)

MEMBER_PAIRS_SQL = f"""
SELECT DISTINCT event_date AS date, member_id FROM ({_logins_sql(DEFAULT_START, DEFAULT_END)})
"""

DAILY_MEMBERS_MERGE_SQL = f"""
WITH old AS ({_lists_sql("2026-03-02", "2026-03-16")}), new AS ({_lists_sql("2026-03-10", "2026-03-24")})
SELECT * FROM new UNION ALL SELECT * FROM old WHERE date NOT IN (SELECT date FROM new)
"""

# Exact distinct members per day: the estimate must equal it on days under 100 members.
DAILY_MEMBER_COUNT_SQL = """
SELECT event_date, count(DISTINCT member_id) AS members FROM member_events
WHERE event_kind = 'login' AND member_id IS NOT NULL AND member_id <> -1
GROUP BY event_date
"""

LOGIN_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT member_id, CAST(event_time AS DATE) AS day FROM ({LOGIN_RANGE_SQL})),
c AS (SELECT member_id, min(day) AS cohort_date FROM d GROUP BY member_id),
s AS (SELECT cohort_date, count(*) AS cohort_size FROM c GROUP BY cohort_date)
SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS day_number, count(*) AS members, any_value(cohort_size) AS cohort_size
FROM d JOIN c USING (member_id) JOIN s USING (cohort_date) GROUP BY ALL"""

SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT event_id, member_id, event_time, event_kind FROM member_events
           WHERE member_id IS NOT NULL AND member_id <> -1),
s AS (SELECT *, COALESCE(epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000, false) AS starts
      FROM e WINDOW w AS (PARTITION BY member_id ORDER BY event_time, event_id)),
n AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY member_id ORDER BY event_time, event_id) AS visit FROM s)
SELECT member_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       count(*) FILTER (event_kind = 'pay') AS payments
FROM n GROUP BY member_id, visit"""
