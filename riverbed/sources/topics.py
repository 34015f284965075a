"""Topic logs stored as tables.

A topic frame has ``rec_offset`` (unique, rising with arrival), ``shard`` (the
partition), ``rec_key``, ``rec_value`` (JSON text) and ``rec_time`` (broker time).
This module turns logs into tables (changelogs) and finds replay start
positions; ``riverbed.streaming.sources`` reads logs as streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.functions.json import json_text_map, keep_where

KEYED_TOPIC_SCHEMA = "rec_offset bigint, shard int, rec_key string, rec_value string, rec_time timestamp"
UNKEYED_TOPIC_SCHEMA = "rec_offset bigint, shard int, rec_value string, rec_time timestamp"


def is_delete(value: Column) -> Column:
    """A null or empty value deletes its key."""
    return value.isNull() | (value == "")


def changelog_records(log: DataFrame) -> DataFrame:
    """Records that take part in a changelog: a key, and a value that is a JSON
    object (an upsert) or null/empty (a delete). Other values are ignored."""
    keyed = log.where(F.col("rec_key").isNotNull())
    parsed = F.struct(json_text_map(F.col("rec_value")).alias("fields"))
    return keep_where(keyed, parsed, lambda p: is_delete(F.col("rec_value")) | p["fields"].isNotNull())


def changelog_table(log: DataFrame) -> DataFrame:
    """Latest record per key, deletes applied: rec_key, fields, last_offset, updated_at.

    ``max_by`` is a partial aggregate, so a key updated very often is first
    reduced inside each map task and never gathers its history in one place.
    """
    latest = (changelog_records(log)
              .groupBy("rec_key")
              .agg(F.max_by(F.struct("rec_offset", "rec_time", "fields"), "rec_offset").alias("w")))
    return (latest
            .select("rec_key",
                    F.col("w.fields").alias("fields"),
                    F.col("w.rec_offset").alias("last_offset"),
                    F.col("w.rec_time").alias("updated_at"))
            .where(F.col("fields").isNotNull()))


def start_offsets_from_time(log: DataFrame, start_time) -> DataFrame:
    """Per shard, the first offset a replay from ``start_time`` must read.

    The lowest offset whose record time is at or after the start; a shard with
    no such record starts at its end (highest offset + 1). ``start_time`` of 0
    or None means the earliest record. One pass, one partial aggregate per shard.
    """
    if start_time in (0, None):
        at_or_after = F.lit(True)
    else:
        at_or_after = F.col("rec_time") >= F.lit(start_time).cast("timestamp")
    return (log.groupBy("shard")
            .agg(F.min(F.when(at_or_after, F.col("rec_offset"))).alias("_first"),
                 F.max("rec_offset").alias("_last"))
            .select("shard", F.coalesce("_first", F.col("_last") + 1).alias("start_offset")))


def read_from_time(log: DataFrame, start_time) -> DataFrame:
    """Every record at or after its shard's start offset, including records
    after the start whose own time is older. The start table has one row per
    shard, so joining it is a broadcast by construction."""
    if start_time in (0, None):
        return log
    starts = start_offsets_from_time(log, start_time)
    return (log.join(F.broadcast(starts), "shard")
            .where(F.col("rec_offset") >= F.col("start_offset"))
            .drop("start_offset"))
