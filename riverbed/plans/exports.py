"""The write side of the jobs: topics, quarantines, text exports, index folders
and upserted tables.

Where a job has a main output and a quarantine (or side output), one write holds
both: rows carry a ``route`` column and the write is partitioned by it.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.json import variant_text_map
from riverbed.functions.times import millis_of_nanos
from riverbed.plans import feeds, logins, messages, metrics, staff, words
from riverbed.sinks.documents import write_index_documents, write_lookup_documents
from riverbed.sinks.files import write_bucketed_text, write_gzip_text
from riverbed.sinks.tables import read_partitions, upsert, upsert_partitions
from riverbed.sources.delimited import parse_feed_lines
from riverbed.sources.tables import read_table
from riverbed.session import use_utc


def publish_feeds(spark: SparkSession, data_dir: str, out_dir: str, num_partitions: int = 4) -> None:
    """Valid producer lines to ``out_dir/route=topic/topic=<feed>/partition=<n>``;
    malformed lines to ``out_dir/route=quarantine`` with their reason."""
    use_utc(spark)
    classified = parse_feed_lines(read_table(spark, data_dir, "feed_lines"))
    records = feeds.keyed_records(classified, num_partitions)
    valid = records.select(F.lit("topic").alias("route"), "line_id", "topic", "rec_key", "partition", "value",
                           F.lit(None).cast("string").alias("line"), F.lit(None).cast("string").alias("reason"))
    rejected = classified.where(~F.col("valid")).select(
        F.lit("quarantine").alias("route"), "line_id", F.col("feed").alias("topic"),
        F.lit(None).cast("string").alias("rec_key"), F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("string").alias("value"), "line", "reason")
    (valid.unionByName(rejected).write.mode("errorifexists")
     .partitionBy("route", "topic").parquet(out_dir))


def export_word_counts_gzip(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """'word count' lines of the 30 s window counts as gzip text files."""
    write_gzip_text(words.word_count_gzip_export(spark, data_dir), out_dir)


def export_word_counts_hourly(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """'word<TAB>count' lines under one folder per hour, files rolled at about 4 MiB."""
    write_bucketed_text(words.word_count_hourly_folders(spark, data_dir), out_dir, line_bytes=10)


def export_word_routes(spark: SparkSession, data_dir: str, out_dir: str, seconds: int = 5) -> None:
    """Short-word window counts and the long-word side output in one write; each reads the lines.
    The streaming form, ``short_words_with_side_output``, splits them once."""
    use_utc(spark)
    toks = words.routed(words.tokens(read_table(spark, data_dir, "verse_lines")))
    short = (words.window_counts(toks.where(F.col("route") == "main"), seconds)
             .select(F.lit("main").alias("route"),
                     F.concat_ws(" ", F.col("window_start").cast("string"), "word",
                                 F.col("count").cast("string")).alias("value")))
    side = toks.where(F.col("route") == "side").select(
        F.lit("side").alias("route"), F.concat(F.lit(words.REJECT_PREFIX), "word").alias("value"))
    short.unionByName(side).write.mode("errorifexists").partitionBy("route").text(out_dir)


def export_message_buckets(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Message lines under hourly folders of their own TimeStamp; the rest under bucket=quarantine."""
    use_utc(spark)
    lines = messages.timed_lines(read_table(spark, data_dir, "channel_messages"))
    routed = lines.select(F.coalesce("bucket", F.lit("quarantine")).alias("bucket"),
                          F.col("payload").alias("line"))
    write_bucketed_text(routed, out_dir, line_bytes=200)


def write_metric_indexes(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Metric documents under one folder per index; undecodable records, with their
    raw value, under index_name=dead_letter."""
    use_utc(spark)
    log = read_table(spark, data_dir, "metric_points")
    decoded = metrics.decode(log)
    docs = decoded.select(
        "rec_offset",
        F.when(F.col("ok"), F.concat(F.lit(metrics.INDEX_PREFIX), "name")).otherwise(F.lit("dead_letter"))
        .alias("index_name"),
        F.when(F.col("ok"), metrics.metric_document()).otherwise(F.col("rec_value")).alias("doc"))
    write_index_documents(docs, out_dir)


def write_index_state(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """The employee index state (latest document and version per id) and the dead letters.
    Single documents are read from the state with ``sinks.documents.lookup_documents``."""
    use_utc(spark)
    requests = read_table(spark, data_dir, "staff_docs")
    write_lookup_documents(staff.index_state(requests), os.path.join(out_dir, "state"))
    requests.where(staff.is_empty_request()).write.mode("errorifexists").parquet(os.path.join(out_dir, "dead_letter"))


def upsert_daily_members(spark: SparkSession, data_dir: str, table_path: str, new_path: str,
                         start=logins.DEFAULT_START, end=logins.DEFAULT_END) -> DataFrame:
    """Upsert the daily members of [start, end) into the table at ``table_path`` and
    write the result to ``new_path``; dates outside the range stay as they were."""
    fresh = logins.daily_login_members(spark, data_dir, start, end)
    try:
        merged = upsert(spark.read.parquet(table_path), fresh, ["date"])
    except AnalysisException:
        merged = fresh
    merged.write.mode("errorifexists").parquet(new_path)
    return spark.read.parquet(new_path)


def keep_daily_members(spark: SparkSession, data_dir: str, table_path: str, start=logins.DEFAULT_START,
                       end=logins.DEFAULT_END) -> DataFrame:
    """Upsert the daily members of [start, end) into the table kept at ``table_path``, one partition a day.
    Files of other days are neither read nor written."""
    upsert_partitions(logins.daily_login_members(spark, data_dir, start, end), table_path, ["date"], "date")
    return read_partitions(spark, table_path)


def jdbc_names_to_cells(spark: SparkSession, url: str, table: str, key_column: str, lower: int, upper: int,
                        num_partitions: int, out_path: str, properties: dict | None = None) -> None:
    """Copy the ``name`` column of a relational table into cells (family cf1,
    qualifier name, row key = name), reading in parallel key ranges."""
    from riverbed.plans.accounts import name_cells
    from riverbed.sinks.wide import append_cells
    from riverbed.sources.jdbc import read_key_ranges
    users = read_key_ranges(spark, url, table, key_column, lower, upper, num_partitions, properties)
    append_cells(name_cells(users.select("name")), out_path, "cf1")


def write_rekeyed_orders(spark: SparkSession, data_dir: str, out_dir: str, num_partitions: int = 4) -> None:
    """Orders re-keyed by item name into a repartition topic folder, one sub-folder per partition."""
    from riverbed.plans.shop import purchase_rekey_partition
    from riverbed.sinks.topics import write_topic_folder
    records = purchase_rekey_partition(spark, data_dir, num_partitions).select(
        "rec_offset", F.col("item_name").alias("rec_key"), F.col("value").alias("rec_value"), "partition")
    write_topic_folder(records, out_dir, mode="errorifexists")


def write_decoded_metrics(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Typed metrics under route=decoded and undecodable records (offset and raw
    value) under route=quarantine, from one parse of each record."""
    use_utc(spark)
    log = read_table(spark, data_dir, "metric_points")
    d = metrics.decode(log)
    empty = F.create_map().cast("map<string,string>")
    out = d.select(
        F.when(F.col("ok"), F.lit("decoded")).otherwise(F.lit("quarantine")).alias("route"),
        "rec_offset",
        F.when(F.col("ok"), F.col("name")).alias("name"),
        F.when(F.col("ok"), F.col("ts_ns")).alias("ts_ns"),
        F.when(F.col("ok"), F.timestamp_millis(millis_of_nanos(F.col("ts_ns")))).alias("event_time"),
        F.when(F.col("ok"), F.coalesce(variant_text_map(F.col("fields_v")), empty)).alias("fields"),
        F.when(F.col("ok"), F.coalesce(variant_text_map(F.col("tags_v")), empty)).alias("tags"),
        F.when(~F.col("ok"), F.col("rec_value")).alias("rec_value"))
    out.write.mode("errorifexists").partitionBy("route").parquet(out_dir)


def upsert_daily_members_jdbc(spark: SparkSession, url: str, table: str, table_path: str, new_path: str,
                              start=logins.DEFAULT_START, end=logins.DEFAULT_END,
                              properties: dict | None = None) -> DataFrame:
    """As ``upsert_daily_members``, reading the login rows with a date-bounded query
    that the database runs (fetch size 10,000)."""
    fresh = logins.member_lists(logins.member_pairs(logins.read_login_events_jdbc(
        spark, url, table, start, end, properties)))
    try:
        merged = upsert(spark.read.parquet(table_path), fresh, ["date"])
    except AnalysisException:
        merged = fresh
    merged.write.mode("errorifexists").parquet(new_path)
    return spark.read.parquet(new_path)


def index_positions(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the postings of all 'staff' positions once, for any number of searches with ``search_index``."""
    from riverbed.operators.search import write_index
    from riverbed.plans.staff import staff_documents
    write_index(staff_documents(spark, data_dir), "doc_id", "position", path)
