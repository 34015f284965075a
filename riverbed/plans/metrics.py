"""Metrics topic jobs.

A metric record decodes when its value is a JSON object whose ``name`` is
non-empty text, ``fields`` and ``tags`` are objects or absent, and
``timestamp`` is an integer (epoch nanoseconds) or null/absent. Unknown
top-level members are ignored. Event time is the timestamp integer-divided by
10^6 as epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.functions.json import (holds_object, is_variant_integer, is_variant_object, is_variant_string,
                                     json_member, json_value, keep_where, variant_as_string, variant_text_map,
                                     variant_type, without_null_members)
from riverbed.functions.text import not_blank
from riverbed.functions.times import millis_of_nanos
from riverbed.operators.ordered import max_before
from riverbed.session import use_utc
from riverbed.sinks.wide import map_cells
from riverbed.sources.tables import read_table
from riverbed.sources.topics import read_from_time, start_offsets_from_time

INDEX_PREFIX = "flink_"
DEFAULT_START = "2026-03-16 00:00:00"
WINDOW_SECONDS = 30
WATERMARK_DELAY_MS = 1
DEFAULT_FIELD = "latency_ms"


def _empty_text_map() -> Column:
    return F.create_map().cast("map<string,string>")


def _parts() -> Column:
    """Top-level members of the parsed value, as variants, plus the object test."""
    v = F.col("_v")
    return F.struct(
        holds_object(v, F.col("rec_value")).alias("_obj"),
        json_member(v, "name").alias("_name"),
        json_member(v, "timestamp").alias("_ts"),
        json_member(v, "fields").alias("fields_v"),
        json_member(v, "tags").alias("tags_v"))


def _decodes(p: Column) -> Column:
    """The decode rule over the parts struct."""
    ts_type = variant_type(p["_ts"])
    return F.coalesce(
        p["_obj"]
        & is_variant_string(p["_name"])
        & (F.length(variant_as_string(p["_name"])) > 0)
        & (p["fields_v"].isNull() | is_variant_object(p["fields_v"]))
        & (p["tags_v"].isNull() | is_variant_object(p["tags_v"]))
        & (p["_ts"].isNull() | ts_type.isin("VOID", "BIGINT", "INT", "SMALLINT", "TINYINT")),
        F.lit(False))


def _finish(df: DataFrame) -> DataFrame:
    return (df.withColumn("name", variant_as_string(F.col("_name")))
            .withColumn("ts_ns", F.when(is_variant_integer(F.col("_ts")),
                                        F.try_variant_get(F.col("_ts"), "$", "bigint")))
            .drop("_v", "_obj", "_name", "_ts"))


def decode(log: DataFrame) -> DataFrame:
    """Every record with ``ok`` and the decoded members: name, ts_ns, fields_v, tags_v (variants)."""
    parsed = log.withColumn("_v", json_value(F.col("rec_value")))
    parts = parsed.withColumn("_p", _parts())
    flat = parts.select(*log.columns, "_p.*", _decodes(F.col("_p")).alias("ok"))
    return _finish(flat)


def decoded(log: DataFrame) -> DataFrame:
    """Records that decode, parsed once per row (see ``keep_where``)."""
    parsed = log.withColumn("_v", json_value(F.col("rec_value")))
    kept = keep_where(parsed, _parts(), _decodes)
    return _finish(kept)


def typed_metrics(log: DataFrame) -> DataFrame:
    """Decoded records as typed rows with text maps for fields and tags."""
    return decoded(log).select(
        "rec_offset", "name", "ts_ns",
        F.timestamp_millis(millis_of_nanos(F.col("ts_ns"))).alias("event_time"),
        F.coalesce(variant_text_map(F.col("fields_v")), _empty_text_map()).alias("fields"),
        F.coalesce(variant_text_map(F.col("tags_v")), _empty_text_map()).alias("tags"))


def quarantined(log: DataFrame) -> DataFrame:
    """Records that do not decode, with their raw value."""
    parsed = log.withColumn("_v", json_value(F.col("rec_value")))
    return keep_where(parsed, _parts(), lambda p: ~_decodes(p)).select("rec_offset", "rec_value")


def metric_document(mode: str = "non_null") -> Column:
    """The metric as JSON: name, timestamp, fields, tags.

    'all' writes every member, 'non_null' omits null ones at every level, and
    'non_empty' also those that hold empty text or an empty object.
    """
    if mode not in ("all", "non_null", "non_empty"):
        raise ValueError(f"unknown mode {mode!r}")
    text = F.to_json(F.struct(F.col("name"), F.col("ts_ns").alias("timestamp"),
                              F.col("fields_v").alias("fields"), F.col("tags_v").alias("tags")),
                     {"ignoreNullFields": "false"})
    return text if mode == "all" else without_null_members(text, empty_too=mode == "non_empty")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "metric_points")


def metric_decode_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed metric rows; records that fail to decode go to the quarantine instead."""
    return typed_metrics(_log(spark, data_dir))


def metric_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine side of decoding: rec_offset and raw value."""
    return quarantined(_log(spark, data_dir))


def name_index_documents(log: DataFrame) -> DataFrame:
    """One search document per decoded metric, in the index of its name; the
    topic offset is the document id, so a replay overwrites."""
    return decoded(log).select("rec_offset", F.concat(F.lit(INDEX_PREFIX), "name").alias("index_name"),
                               "name", metric_document().alias("doc"))


def metrics_to_name_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics as documents for one index per metric name."""
    return name_index_documents(_log(spark, data_dir))


def replay(log: DataFrame, start_time) -> DataFrame:
    """Records from each shard's start offset for ``start_time``, re-encoded as JSON."""
    return (decoded(read_from_time(log, start_time))
            .select("shard", "rec_offset", "rec_time", metric_document().alias("value")))


def metrics_replay_from_time(spark: SparkSession, data_dir: str, start_time=0) -> DataFrame:
    """Replay from a chosen time, or everything: shard, offset, original record time, JSON value."""
    return replay(_log(spark, data_dir), start_time)


def topic_start_offsets_from_time(spark: SparkSession, data_dir: str, start_time=DEFAULT_START) -> DataFrame:
    """Per shard, the offset a replay from ``start_time`` starts at."""
    return start_offsets_from_time(_log(spark, data_dir), start_time)


def field_cells(log: DataFrame) -> DataFrame:
    """One cell per non-null field of each decoded metric; row key = offset."""
    metrics = decoded(log.where(not_blank(F.col("rec_value"))))
    return map_cells(metrics, F.col("rec_offset"), "cf", variant_text_map(F.col("fields_v")),
                     F.unix_millis("rec_time"))


def metrics_to_wide_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric field values as wide-column cells."""
    return field_cells(_log(spark, data_dir))


def _numeric(v: Column) -> Column:
    t = variant_type(v)
    return F.when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                  | t.startswith("DECIMAL"), F.try_variant_get(v, "$", "double"))


def timed_points(log: DataFrame, field: str = DEFAULT_FIELD) -> DataFrame:
    """Decoded points with event time and the chosen numeric field value."""
    pts = decoded(log).where(F.col("ts_ns").isNotNull())
    value = _numeric(F.try_variant_get(F.col("fields_v"), f"$['{field}']", "variant"))
    return pts.select("rec_offset", "rec_time", "name",
                      F.timestamp_millis(millis_of_nanos(F.col("ts_ns"))).alias("event_time"),
                      value.alias("value"))


def payload_windows(points: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    return (points.groupBy(F.window("event_time", f"{seconds} seconds").alias("w"), "name")
            .agg(F.count(F.lit(1)).alias("points"), F.sum("value").alias("value_sum"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "name", "points", "value_sum"))


def metric_window_payload_time(spark: SparkSession, data_dir: str, field: str = DEFAULT_FIELD) -> DataFrame:
    """Points and the sum of one field per metric name per 30 s of payload time."""
    return payload_windows(timed_points(_log(spark, data_dir), field))


def record_windows(log: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    return (log.groupBy(F.window("rec_time", f"{seconds} seconds").alias("w"), "shard")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.coalesce(F.sum(F.octet_length("rec_value")), F.lit(0)).cast("bigint").alias("bytes"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "shard", "records", "bytes"))


def metric_window_record_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and bytes per shard per 30 s of record time."""
    return record_windows(_log(spark, data_dir))


def _window_end_ms(event_ms: Column, seconds: int) -> Column:
    size = seconds * 1000
    return (F.floor(event_ms / size) + 1) * size


def late_points(log: DataFrame, seconds: int = WINDOW_SECONDS, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Points a windowed count drops as late when points arrive in offset order.

    The watermark before a point is the highest event time among earlier
    offsets minus the delay; the running maximum is computed per offset range
    plus a per-range prefix, never in one task. The ranges come from the raw
    log, so finding them parses nothing.
    """
    with_ms = timed_points(log).withColumn("_e", F.unix_millis("event_time"))
    seen = max_before(with_ms, "rec_offset", "_e", "_max_before", ranges_of=log)
    wm = F.col("_max_before") - delay_ms
    return (seen.where(F.col("_max_before").isNotNull() & (_window_end_ms(F.col("_e"), seconds) <= wm))
            .select("rec_offset", "name", "event_time", F.timestamp_millis(wm).alias("watermark")))


def late_metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric points that a 30 s event-time window count drops as late."""
    return late_points(_log(spark, data_dir))


def ingest_rows(log: DataFrame) -> DataFrame:
    return log.select("rec_offset", "shard", "rec_value", "rec_time", F.to_date("rec_time").alias("ingest_date"))


def host_day_counts(log: DataFrame) -> DataFrame:
    """Decoded points per host tag and UTC day, with the host's share of the day's points."""
    points = decoded(log).select(
        F.to_date(F.timestamp_millis(millis_of_nanos(F.col("ts_ns")))).alias("day"),
        F.try_variant_get(F.col("tags_v"), "$.host", "string").alias("host"))
    per_host = (points.where(F.col("day").isNotNull())
                .groupBy("day", "host").agg(F.count(F.lit(1)).alias("points")))
    per_day = per_host.groupBy("day").agg(F.sum("points").alias("_day_points"))
    return (per_host.join(per_day, "day")
            .select("day", "host", "points", (F.col("points") / F.col("_day_points")).alias("share")))


def metric_points_per_host_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per source host and day of payload time, to spot hosts that dominate the topic."""
    return host_day_counts(_log(spark, data_dir))


def metric_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw topic, unchanged, with the UTC day of each record for partitioning."""
    return ingest_rows(_log(spark, data_dir))


def encode(log: DataFrame, mode: str = "non_null") -> DataFrame:
    """Decoded metrics back to JSON with all, non-null or non-empty members."""
    return decoded(log).select("rec_offset", metric_document(mode).alias("json"))


def metric_json_encode(spark: SparkSession, data_dir: str, mode: str = "non_null") -> DataFrame:
    """Decoded metrics encoded back to JSON text."""
    return encode(_log(spark, data_dir), mode)


def _host_tag() -> Column:
    """The host tag as written; null when it is absent or not text."""
    host = F.try_variant_get(F.col("tags_v"), "$.host", "variant")
    return F.when(is_variant_string(host), variant_as_string(host))


def daily_rollup(log: DataFrame) -> DataFrame:
    """Count, range, mean and last value per day, host, metric and numeric field.

    All of them are partial aggregates, so a host with a large share of the points is reduced
    before the shuffle, and the order of the records does not matter.
    """
    values = (decoded(log).where(F.col("ts_ns").isNotNull())
              .select("rec_offset", "ts_ns", "name", _host_tag().alias("host"),
                      F.explode(F.try_variant_get(F.col("fields_v"), "$", "map<string,variant>")).alias("field", "_value"))
              .withColumn("value", _numeric(F.col("_value"))).where(F.col("value").isNotNull()))
    day = F.to_date(F.timestamp_millis(millis_of_nanos(F.col("ts_ns"))))
    return values.groupBy(day.alias("day"), "host", "name", "field").agg(
        F.count("value").alias("samples"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"), F.max_by("value", F.struct("ts_ns", "rec_offset")).alias("last_value"))


def metric_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statistics per host, metric and field, for long-term storage and dashboards."""
    return daily_rollup(_log(spark, data_dir))


def path_health(log: DataFrame, name: str = "http") -> DataFrame:
    """Requests, errors (status 500 and above) and latency percentiles per hour and path.

    A percentile is the smallest latency that at least that share of the requests doesn't exceed.
    """
    def field(member: str) -> Column:
        return F.try_variant_get(F.col("fields_v"), f"$.{member}", "variant")

    requests = (decoded(log).where((F.col("name") == name) & F.col("ts_ns").isNotNull() & is_variant_string(field("path")))
                .select(F.date_trunc("hour", F.timestamp_millis(millis_of_nanos(F.col("ts_ns")))).alias("hour"),
                        variant_as_string(field("path")).alias("path"), _numeric(field("status")).alias("status"),
                        _numeric(field("latency_ms")).alias("latency")))
    return requests.groupBy("hour", "path").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.coalesce(F.col("status") >= 500, F.lit(False))).alias("errors"),
        *[F.expr(f"percentile_disc(0.{share}) WITHIN GROUP (ORDER BY latency)").alias(f"p{share}") for share in (50, 95, 99)])


def http_path_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many requests came in per hour and path, how many failed and how slow they were."""
    return path_health(_log(spark, data_dir))


def host_silences(log: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Periods of more than ``gap_seconds`` in which a host sent nothing; silent_to is null while it lasts.

    Two points in one slot of the gap's length are never further apart than the gap. So only the first and
    last time of each host and slot are kept, by a partial aggregate, before a host's slots are put in order.
    """
    gap = gap_seconds * 1000
    points = (decoded(log).where(F.col("ts_ns").isNotNull())
              .select(_host_tag().alias("host"), millis_of_nanos(F.col("ts_ns")).alias("at")).where(F.col("host").isNotNull()))
    slots = (points.groupBy("host", F.floor(F.col("at") / gap).alias("slot"))
             .agg(F.min("at").alias("first"), F.max("at").alias("last")))
    latest = slots.agg(F.max("last")).scalar()
    following = slots.withColumn("next", F.lead("first").over(Window.partitionBy("host").orderBy("slot")))
    return (following.where(F.coalesce("next", latest) - F.col("last") > gap)
            .select("host", F.timestamp_millis("last").alias("silent_from"), F.timestamp_millis("next").alias("silent_to")))


def metric_host_silences(spark: SparkSession, data_dir: str, gap_seconds: int = 3600) -> DataFrame:
    """When each host sent no metrics for over an hour, hosts that are still silent included."""
    return host_silences(_log(spark, data_dir), gap_seconds)


def alert_episodes(log: DataFrame, name: str = "cpu", field: str = "usage", limit: float = 0.9, least: int = 2,
                   slot_seconds: int = 3600) -> DataFrame:
    """Unbroken runs of at least ``least`` readings of a host above ``limit``.

    All readings between two low ones form a stretch, known by the low reading before it. Stretches are
    cut out within each host and hour, so a host with very many readings spreads over tasks. Then only
    alerts and the stretches that an hour's bounds cut are put in order per host and joined.
    """
    value = _numeric(F.try_variant_get(F.col("fields_v"), f"$['{field}']", "variant"))
    readings = (decoded(log).where((F.col("name") == name) & F.col("ts_ns").isNotNull())
                .select("rec_offset", "ts_ns", _host_tag().alias("host"), value.alias("value"))
                .where(F.col("host").isNotNull() & F.col("value").isNotNull())
                .withColumn("at", F.struct("ts_ns", "rec_offset")).withColumn("high", F.col("value") > limit)
                .withColumn("slot", F.floor(F.col("ts_ns") / (slot_seconds * 1_000_000_000))))
    before = Window.partitionBy("host", "slot").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (readings.withColumn("low", F.max(F.when(~F.col("high"), F.col("at"))).over(before))
                 .groupBy("host", "slot", "low")
                 .agg(F.count_if("high").alias("readings"), F.min(F.when(F.col("high"), F.col("at"))).alias("first"),
                      F.max(F.when(F.col("high"), F.col("value"))).alias("peak"),
                      F.max(F.when(~F.col("high"), F.col("at"))).alias("end"))
                 .withColumn("last_low", F.max("end").over(Window.partitionBy("host", "slot")))
                 .where(F.col("low").isNull() | F.col("end").isNull() | (F.col("end") == F.col("last_low"))
                        | (F.col("readings") >= least)))
    # A stretch without a low reading before it in its hour follows the last one of the hours before.
    earlier = (Window.partitionBy("host").orderBy("slot", F.asc_nulls_first("low"))
               .rowsBetween(Window.unboundedPreceding, -1))
    joined = (stretches.withColumn("low", F.coalesce("low", F.max(F.coalesce("end", "low")).over(earlier))).groupBy("host", "low")
              .agg(F.sum("readings").alias("readings"), F.min("first").alias("first"), F.max("peak").alias("peak"),
                   F.max("end").alias("end")))
    return joined.where(F.col("readings") >= least).select(
        F.col("first.rec_offset").alias("first_offset"), "host",
        F.timestamp_millis(millis_of_nanos(F.col("first.ts_ns"))).alias("alert_from"),
        F.timestamp_millis(millis_of_nanos(F.col("end.ts_ns"))).alias("alert_to"), "readings", "peak")


def metric_alert_episodes(spark: SparkSession, data_dir: str, name: str = "cpu", field: str = "usage", limit: float = 0.9,
                          least: int = 2) -> DataFrame:
    """When a host's readings stayed above a limit: begin, end and highest value of each alert."""
    return alert_episodes(_log(spark, data_dir), name, field, limit, least)


# ---------------------------------------------------------------- the results stated in SQL (DuckDB)

_DECODES_SQL = """(json_valid(rec_value) AND json_type(rec_value) = 'OBJECT'
  AND COALESCE(json_type(rec_value, '$.name') = 'VARCHAR' AND length(rec_value->>'name') > 0, false)
  AND COALESCE(json_type(rec_value, '$.fields'), 'OBJECT') = 'OBJECT'
  AND COALESCE(json_type(rec_value, '$.tags'), 'OBJECT') = 'OBJECT'
  AND COALESCE(json_type(rec_value, '$.timestamp'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT'))"""

_POINTS_SQL = f"""
WITH pts AS (
  SELECT rec_offset, rec_time, rec_value->>'name' AS name,
         epoch_ms(CAST(rec_value->>'timestamp' AS BIGINT) // 1000000) AS event_time,
         CASE WHEN json_type(rec_value, '$.fields.{DEFAULT_FIELD}') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(rec_value->>'$.fields.{DEFAULT_FIELD}' AS DOUBLE) END AS value
  FROM metric_points
  WHERE {_DECODES_SQL} AND json_type(rec_value, '$.timestamp') IN ('UBIGINT', 'BIGINT')
)"""

START_OFFSETS_SQL = f"""
SELECT shard, COALESCE(min(CASE WHEN rec_time >= TIMESTAMPTZ '{DEFAULT_START}+00' THEN rec_offset END),
                       max(rec_offset) + 1) AS start_offset
FROM metric_points GROUP BY shard"""

PAYLOAD_WINDOWS_SQL = _POINTS_SQL + """
SELECT make_timestamp((epoch_us(event_time) // 30000000) * 30000000) AS window_start,
       make_timestamp((epoch_us(event_time) // 30000000) * 30000000 + 30000000) AS window_end,
       name, count(*) AS points, sum(value) AS value_sum
FROM pts GROUP BY ALL"""

RECORD_WINDOWS_SQL = """
SELECT make_timestamp((epoch_us(rec_time) // 30000000) * 30000000) AS window_start,
       make_timestamp((epoch_us(rec_time) // 30000000) * 30000000 + 30000000) AS window_end,
       shard, count(*) AS records, COALESCE(sum(octet_length(encode(rec_value))), 0) AS bytes
FROM metric_points GROUP BY ALL"""

LATE_POINTS_SQL = _POINTS_SQL + """
SELECT rec_offset, name, event_time, epoch_ms(seen - 1) AS watermark FROM (
  SELECT *, max(epoch_ms(event_time)) OVER (ORDER BY rec_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS seen
  FROM pts
) WHERE seen IS NOT NULL AND (epoch_ms(event_time) // 30000 + 1) * 30000 <= seen - 1"""

INGEST_SQL = """
SELECT rec_offset, shard, rec_value, rec_time, CAST(rec_time AS DATE) AS ingest_date FROM metric_points"""

HOST_DAY_COUNTS_SQL = _POINTS_SQL.replace(
    "rec_value->>'name' AS name,", "rec_value->>'name' AS name, rec_value->>'$.tags.host' AS host,") + """,
h AS (SELECT CAST(event_time AS DATE) AS day, host, count(*) AS points FROM pts GROUP BY ALL)
SELECT day, host, points, points / sum(points) OVER (PARTITION BY day) AS share FROM h"""

QUARANTINE_SQL = f"""
SELECT rec_offset, rec_value FROM metric_points
WHERE rec_offset NOT IN (SELECT rec_offset FROM metric_points WHERE {_DECODES_SQL})
"""

_DECODED_SQL = f"""
WITH d AS (SELECT rec_offset, rec_time, rec_value FROM metric_points WHERE {_DECODES_SQL})"""


def _text_map_sql(member: str) -> str:
    return f"""COALESCE((SELECT map_from_entries(list(struct_pack(
        k := key, v := json_extract_string(rec_value, '$.{member}."' || key || '"'))))
        FROM (SELECT unnest(json_keys(rec_value, '$.{member}')) AS key)), MAP {{}})"""


DECODED_METRICS_SQL = _DECODED_SQL + f"""
SELECT rec_offset, rec_value->>'name' AS name, CAST(rec_value->>'timestamp' AS BIGINT) AS ts_ns,
       epoch_ms(CAST(rec_value->>'timestamp' AS BIGINT) // 1000000) AS event_time,
       {_text_map_sql("fields")} AS fields,
       {_text_map_sql("tags")} AS tags
FROM d"""

# The cells without their version, which the job is free to choose.
FIELD_CELLS_SQL = _DECODED_SQL + """
SELECT CAST(rec_offset AS VARCHAR) AS row_key, 'cf' AS family, key AS qualifier,
       json_extract_string(rec_value, '$.fields."' || key || '"') AS value
FROM (SELECT rec_offset, rec_value, unnest(json_keys(rec_value, '$.fields')) AS key
      FROM d WHERE regexp_matches(rec_value, '\\S'))
WHERE json_type(rec_value, '$.fields."' || key || '"') <> 'NULL'"""

_HOST_SQL = "CASE WHEN json_type(rec_value, '$.tags.host') = 'VARCHAR' THEN rec_value->>'$.tags.host' END"

DAILY_ROLLUP_SQL = _DECODED_SQL + f"""
SELECT CAST(epoch_ms(ts // 1000000) AS DATE) AS day, host, name, field, count(*) AS samples, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS avg_value, arg_max(value, (ts, rec_offset)) AS last_value
FROM (
  SELECT *, TRY_CAST(json_extract_string(rec_value, '$.fields."' || field || '"') AS DOUBLE) AS value FROM (
    SELECT rec_offset, rec_value, CAST(rec_value->>'timestamp' AS BIGINT) AS ts, {_HOST_SQL} AS host,
           rec_value->>'name' AS name, unnest(json_keys(rec_value, '$.fields')) AS field FROM d)
  WHERE ts IS NOT NULL AND json_type(rec_value, '$.fields."' || field || '"') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
GROUP BY ALL"""

def _number_sql(field: str) -> str:
    return (f"CASE WHEN json_type(rec_value, '$.fields.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(rec_value->>'$.fields.{field}' AS DOUBLE) END")


PATH_HEALTH_SQL = _DECODED_SQL + f""",
r AS (SELECT date_trunc('hour', epoch_ms(CAST(rec_value->>'timestamp' AS BIGINT) // 1000000)) AS hour,
             rec_value->>'$.fields.path' AS path, {_number_sql("status")} AS status, {_number_sql("latency_ms")} AS latency
      FROM d WHERE rec_value->>'name' = 'http' AND json_type(rec_value, '$.timestamp') IN ('UBIGINT', 'BIGINT')
        AND json_type(rec_value, '$.fields.path') = 'VARCHAR'),
c AS (SELECT *, cume_dist() OVER (PARTITION BY hour, path ORDER BY latency) AS share FROM r WHERE latency IS NOT NULL),
p AS (SELECT hour, path, min(latency) FILTER (share >= 0.5) AS p50, min(latency) FILTER (share >= 0.95) AS p95,
             min(latency) FILTER (share >= 0.99) AS p99 FROM c GROUP BY ALL),
n AS (SELECT hour, path, count(*) AS requests, count(*) FILTER (status >= 500) AS errors FROM r GROUP BY ALL)
SELECT n.hour, n.path, requests, errors, p50, p95, p99 FROM n LEFT JOIN p ON n.hour = p.hour AND n.path = p.path"""

HOST_SILENCES_SQL = _DECODED_SQL + f""",
p AS (SELECT {_HOST_SQL} AS host, CAST(rec_value->>'timestamp' AS BIGINT) // 1000000 AS ms FROM d),
n AS (SELECT host, ms, lead(ms) OVER (PARTITION BY host ORDER BY ms) AS next
      FROM p WHERE host IS NOT NULL AND ms IS NOT NULL)
SELECT host, epoch_ms(ms) AS silent_from, epoch_ms(next) AS silent_to
FROM n WHERE COALESCE(next, (SELECT max(ms) FROM n)) - ms > 3600000"""

ALERT_EPISODES_SQL = _DECODED_SQL + f""",
r AS (SELECT rec_offset, CAST(rec_value->>'timestamp' AS BIGINT) AS ts, {_HOST_SQL} AS host, {_number_sql("usage")} AS value
      FROM d WHERE rec_value->>'name' = 'cpu'),
n AS (SELECT *, lead(ts) OVER w AS next, count(*) FILTER (value <= 0.9) OVER w AS lows
      FROM r WHERE ts IS NOT NULL AND host IS NOT NULL AND value IS NOT NULL
      WINDOW w AS (PARTITION BY host ORDER BY ts, rec_offset))
SELECT arg_min(rec_offset, (ts, rec_offset)) AS first_offset, host, epoch_ms(min(ts) // 1000000) AS alert_from,
       epoch_ms(arg_max(struct_pack(next := next), (ts, rec_offset)).next // 1000000) AS alert_to, count(*) AS readings,
       max(value) AS peak
FROM n WHERE value > 0.9 GROUP BY host, lows HAVING count(*) >= 2"""
