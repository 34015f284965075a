"""Bus message jobs: decode schemaless JSON payloads, filter by watch sets,
publish on channels and bucket lines by their own time field."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.json import (holds_object, is_variant_integer, is_variant_string, json_member,
                                     json_text_map, json_value, keep_where, variant_as_string)
from riverbed.functions.times import hour_bucket, millis_time
from riverbed.session import use_utc
from riverbed.sources.tables import read_table

DEFAULT_SET = "audit-watch"
DEFAULT_CHANNEL = "watched"


def watched_messages(messages: DataFrame, members: DataFrame, channel: str) -> DataFrame:
    """Messages whose top-level text ``index`` is in the member set, on ``channel``.

    A semi join replaces a per-message set lookup; the planner broadcasts the
    set when it is measured small and shuffles otherwise.
    """
    if not channel:
        raise ValueError("an output channel is required")
    parsed = messages.withColumn("_v", json_value(F.col("payload")))
    parts = F.struct(holds_object(F.col("_v"), F.col("payload")).alias("_obj"),
                     json_member(F.col("_v"), "index").alias("_index"))
    decoded = (keep_where(parsed, parts, lambda p: p["_obj"] & is_variant_string(p["_index"]))
               .withColumn("index_value", variant_as_string(F.col("_index"))))
    kept = decoded.join(members.select(F.col("member").alias("index_value")).distinct(),
                        "index_value", "left_semi")
    return kept.select("msg_id", F.lit(channel).alias("channel"), "index_value",
                       F.col("payload").alias("message"))


def set_members(watch_sets: DataFrame, set_name: str) -> DataFrame:
    if not set_name:
        raise ValueError("a watch set name is required")
    return watch_sets.where(F.col("set_name") == set_name).select("member")


def indexed_message_publish(spark: SparkSession, data_dir: str, set_name: str = DEFAULT_SET,
                            channel: str = DEFAULT_CHANNEL) -> DataFrame:
    """Messages whose index is in a watch set, ready to publish on a channel."""
    use_utc(spark)
    messages = read_table(spark, data_dir, "channel_messages")
    members = set_members(read_table(spark, data_dir, "watch_sets"), set_name)
    return watched_messages(messages, members, channel)


def payload_maps(messages: DataFrame) -> DataFrame:
    """Decodable payloads as maps of top-level member to text; others are skipped."""
    parsed = F.struct(json_text_map(F.col("payload"), numbers_as_written=True).alias("fields"))
    return keep_where(messages.select("msg_id", "channel", "payload"), parsed,
                      lambda p: p["fields"].isNotNull()).select("msg_id", "channel", "fields")


def message_payload_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schemaless payloads as text maps."""
    use_utc(spark)
    return payload_maps(read_table(spark, data_dir, "channel_messages"))


def _bucket_of(v: Column) -> Column:
    """Hour folder from a parsed payload's top-level TimeStamp (epoch ms as an
    integer or as digit text); null when there is none."""
    ts = F.when(holds_object(v, F.col("payload")), json_member(v, "TimeStamp"))
    text = variant_as_string(ts)
    millis = (F.when(is_variant_integer(ts), F.try_variant_get(ts, "$", "bigint"))
              .when(is_variant_string(ts) & text.rlike(r"^[0-9]+$"), text.try_cast("bigint")))
    return hour_bucket(millis_time(millis))


def timed_lines(messages: DataFrame) -> DataFrame:
    """Add ``bucket`` from the payload's TimeStamp; null when unreadable."""
    return messages.withColumn("bucket", _bucket_of(json_value(F.col("payload"))))


def _bucketed(messages: DataFrame, keep_timed: bool) -> DataFrame:
    """Timed or untimed messages, with the payload parsed once per row."""
    parsed = messages.withColumn("_v", json_value(F.col("payload")))
    parts = F.struct(_bucket_of(F.col("_v")).alias("bucket"))
    kept = keep_where(parsed, parts,
                      lambda p: p["bucket"].isNotNull() if keep_timed else p["bucket"].isNull())
    return kept.drop("_v")


def message_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages as lines with the hour folder of their own TimeStamp."""
    use_utc(spark)
    lines = _bucketed(read_table(spark, data_dir, "channel_messages"), True)
    return lines.select("msg_id", "bucket", F.col("payload").alias("line"))


def message_time_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages without a readable TimeStamp."""
    use_utc(spark)
    lines = _bucketed(read_table(spark, data_dir, "channel_messages"), False)
    return lines.select("msg_id", "payload")


def _json_type(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    return {dict: "object", list: "array", str: "string"}.get(type(value), "number")


def _not_json(name: str):
    raise ValueError(f"{name} is not a JSON value")


def payload_fields(payload: str | None) -> list[tuple[str, str]]:
    """Each (path, type) that occurs in a JSON object, at any depth; nothing for other text."""
    try:
        # Of a number only the type matters, and it may have any length, so it isn't computed.
        value = json.loads(payload or "", parse_constant=_not_json, parse_int=len, parse_float=len)
    except (ValueError, RecursionError):
        return []
    found, waiting = set(), [("", value)] if isinstance(value, dict) else []
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            members = [(f"{path}.{name}" if path else name, member) for name, member in value.items()]
        else:
            members = [(f"{path}[]", element) for element in value]
        found.update((name, _json_type(member)) for name, member in members)
        waiting.extend(member for member in members if isinstance(member[1], (dict, list)))
    return sorted(found)


def field_profile(messages: DataFrame) -> DataFrame:
    """Messages of each channel that hold a field with a type, and when it was first and last seen.

    Fields may nest to any depth, which no column expression walks, so Python lists them, once per message.
    """
    @F.pandas_udf("array<struct<path string, json_type string>>")
    def fields(payloads: pd.Series) -> pd.Series:
        return payloads.map(lambda payload: [{"path": p, "json_type": t} for p, t in payload_fields(payload)])

    return (messages.select("channel", "received_at", F.inline(fields("payload"))).groupBy("channel", "path", "json_type")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("received_at").alias("first_seen"),
                 F.max("received_at").alias("last_seen")))


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields occur on each channel, with which types and how often: the basis of a typed schema."""
    use_utc(spark)
    return field_profile(read_table(spark, data_dir, "channel_messages"))


# ---------------------------------------------------------------- the results stated in SQL (DuckDB)

WATCHED_MESSAGES_SQL = f"""
SELECT msg_id, '{DEFAULT_CHANNEL}' AS channel, payload->>'index' AS index_value, payload AS message
FROM channel_messages
WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.index') = 'VARCHAR'
  AND payload->>'index' IN (SELECT member FROM watch_sets WHERE set_name = '{DEFAULT_SET}')
"""

TIME_BUCKETS_SQL = """
SELECT msg_id, strftime(epoch_ms(ms), '%Y-%m-%d--%H') AS bucket, payload AS line FROM (
  SELECT msg_id, payload,
         CASE WHEN json_type(payload, '$.TimeStamp') IN ('UBIGINT', 'BIGINT')
                   OR (json_type(payload, '$.TimeStamp') = 'VARCHAR'
                       AND regexp_full_match(payload->>'TimeStamp', '[0-9]+'))
              THEN TRY_CAST(payload->>'TimeStamp' AS BIGINT) END AS ms
  FROM channel_messages WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
) WHERE ms IS NOT NULL
"""

TIME_QUARANTINE_SQL = """
SELECT msg_id, payload FROM channel_messages
WHERE msg_id NOT IN (
  SELECT msg_id FROM channel_messages
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND (json_type(payload, '$.TimeStamp') IN ('UBIGINT', 'BIGINT')
         OR (json_type(payload, '$.TimeStamp') = 'VARCHAR' AND regexp_full_match(payload->>'TimeStamp', '[0-9]+'))))
"""

PAYLOAD_MAPS_SQL = """
SELECT msg_id, channel,
       COALESCE((SELECT map_from_entries(list(struct_pack(
           k := key, v := json_extract_string(payload, '$."' || key || '"'))))
           FROM (SELECT unnest(json_keys(payload)) AS key)), MAP {}) AS fields
FROM channel_messages WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
"""

FIELD_PROFILE_SQL = """
WITH RECURSIVE t AS (
  SELECT msg_id, channel, received_at, '' AS path, CAST(payload AS JSON) AS v
  FROM channel_messages WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
  UNION ALL
  SELECT msg_id, channel, received_at,
         CASE WHEN json_type(v) = 'ARRAY' THEN t.path || '[]' WHEN t.path = '' THEN e.key ELSE t.path || '.' || e.key END,
         e.value
  FROM t, json_each(t.v) e WHERE json_type(v) IN ('OBJECT', 'ARRAY')
)
SELECT channel, path, CASE json_type(v) WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
         WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(DISTINCT msg_id) AS messages, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM t WHERE path <> '' GROUP BY ALL"""
