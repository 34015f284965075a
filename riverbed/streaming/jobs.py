"""The jobs as Structured Streaming queries.

Every query takes a checkpoint folder: a stopped query restarts from its saved
offsets and state. Sinks are either Spark's file sink (exactly once through its
commit log) or ``foreachBatch`` writers that write each micro-batch to a folder
named by its batch id, so a batch re-run after a failure replaces its own output
instead of adding to it. ``trigger`` defaults to processing what is available
and stopping; pass ``{"processingTime": "10 seconds"}`` to run continuously.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed.functions.text import word_tokens
from riverbed.functions.times import hour_bucket
from riverbed.plans.lookups import enrich_keys, key_counts
from riverbed.plans.messages import watched_messages
from riverbed.plans.metrics import field_cells, ingest_rows
from riverbed.plans.words import tokens, window_counts
from riverbed.session import use_utc
from riverbed.sources.topics import changelog_records, changelog_table

AVAILABLE_NOW = {"availableNow": True}


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()


def _batch_dir(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id}")


# ------------------------------------------------------------------ raw landing

def ingest_metric_topic(stream: DataFrame, table_path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Append every record unchanged to a table partitioned by ingest_date, exactly once."""
    use_utc(stream.sparkSession)
    writer = (ingest_rows(stream).writeStream.format("parquet").outputMode("append")
              .partitionBy("ingest_date").option("path", table_path))
    return _start(writer, checkpoint, trigger)


def metric_cells(stream: DataFrame, table_path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Append each metric's fields as cells of family cf; the row key is the topic
    offset, so a replayed record rewrites the same cells."""
    writer = (field_cells(stream).writeStream.format("parquet").outputMode("append")
              .partitionBy("family").option("path", table_path))
    return _start(writer, checkpoint, trigger)


# ------------------------------------------------------------------ changelog tables

def changelog_updates(stream: DataFrame, changes_path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep the latest record per key as streaming state and write each batch's
    changed keys (deletes included, as null fields) under ``changes_path``."""
    latest = (changelog_records(stream).groupBy("rec_key")
              .agg(F.max_by(F.struct("rec_offset", "rec_time", "rec_value"), "rec_offset").alias("w"))
              .select("rec_key", "w.*"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(changes_path, batch_id))

    return _start(latest.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)


def changelog_snapshot(spark: SparkSession, changes_path: str) -> DataFrame:
    """The table as of the last committed batch: latest change per key, deletes applied."""
    return changelog_table(spark.read.parquet(changes_path).drop("batch"))


# ------------------------------------------------------------------ words

def word_window_counts(lines: DataFrame, seconds: int = 30, delay: str = "0 seconds") -> DataFrame:
    """Windowed word counts with a watermark: lines of a closed window are dropped.

    Blank lines move the watermark too. Their one row without a word goes only after the split:
    an earlier filter would run before the watermark sees them.
    """
    words = lines.withWatermark("arrived_at", delay).select(
        "arrived_at", F.explode_outer(word_tokens(F.col("line"))).alias("word"))
    return window_counts(words.where(F.col("word").isNotNull()), seconds)


def word_count_console(lines: DataFrame, checkpoint: str, seconds: int = 30, delay: str = "0 seconds",
                       sink: str = "console", query_name: str | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """Show closed windows' counts on the console (or a memory table for inspection)."""
    writer = word_window_counts(lines, seconds, delay).writeStream.outputMode("append").format(sink)
    if query_name:
        writer = writer.queryName(query_name)
    return _start(writer, checkpoint, trigger)


def word_count_hourly_folders(lines: DataFrame, out_path: str, checkpoint: str, seconds: int = 30,
                              delay: str = "0 seconds", max_records_per_file: int = 100_000,
                              trigger: dict | None = None) -> StreamingQuery:
    """Write 'word<TAB>count' lines of closed windows under one folder per hour."""
    counts = word_window_counts(lines, seconds, delay)
    out = counts.select(hour_bucket(F.col("window_start")).alias("bucket"),
                        F.concat_ws("\t", "word", F.col("count").cast("string")).alias("value"))
    writer = (out.writeStream.format("text").outputMode("append").partitionBy("bucket")
              .option("maxRecordsPerFile", max_records_per_file).option("path", out_path))
    return _start(writer, checkpoint, trigger)


# ------------------------------------------------------------------ lookups and messages

def lookup_counts(events: DataFrame, updates_path: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Running count of events per looked-up key; each batch's changed counts are
    written under its batch id. Counts live in the checkpointed state."""
    counts = key_counts(enrich_keys(events.where(F.col("member_id").isNotNull()), ordered=False))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(updates_path, batch_id))

    return _start(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)


def latest_counts(spark: SparkSession, updates_path: str) -> DataFrame:
    log = spark.read.parquet(updates_path)
    return log.groupBy("lookup_key").agg(F.max_by("n", "batch").alias("n"))


def publish_watched(messages: DataFrame, members: DataFrame, channel: str, out_path: str,
                    checkpoint: str, source_path: str | None = None,
                    trigger: dict | None = None) -> StreamingQuery:
    """Publish watched messages to the channel folder; the output may not be the input."""
    if source_path and os.path.abspath(out_path) == os.path.abspath(source_path):
        raise ValueError("the output channel must differ from the input")
    writer = (watched_messages(messages, members, channel).writeStream.format("parquet")
              .outputMode("append").option("path", out_path))
    return _start(writer, checkpoint, trigger)


# ------------------------------------------------------------------ metric windows

def metric_payload_windows(stream: DataFrame, field: str = "latency_ms", seconds: int = 30,
                           delay: str = "1 millisecond") -> DataFrame:
    """Points and a field's sum per metric name in windows of payload time; the
    watermark trails the highest event time by ``delay`` and closed windows drop late points."""
    from riverbed.plans.metrics import payload_windows, timed_points
    points = timed_points(stream, field).withWatermark("event_time", delay)
    return payload_windows(points, seconds)


def metric_record_windows(stream: DataFrame, seconds: int = 30, delay: str = "0 seconds") -> DataFrame:
    """Records and bytes per shard in windows of record time, watermarked with no delay."""
    from riverbed.plans.metrics import record_windows
    return record_windows(stream.withWatermark("rec_time", delay), seconds)


def append_windows(windows: DataFrame, table_path: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Write each window once, when the watermark closes it."""
    writer = windows.writeStream.format("parquet").outputMode("append").option("path", table_path)
    return _start(writer, checkpoint, trigger)


# ------------------------------------------------------------------ metrics to indexes

def metrics_to_indexes(stream: DataFrame, out_path: str, checkpoint: str, send_factory,
                       trigger: dict | None = None) -> StreamingQuery:
    """Deliver each decoded metric as a document of index 'flink_<name>' in bulk
    batches (40 rows or 10 MB, 3 retries 2 ms apart).

    Per micro-batch: delivery statuses are written once under ``statuses/``,
    then routed from the stored copy: overload refusals go to ``requeue/``, parse
    refusals to ``dead_letter/`` and any other refusal fails the batch. Records that
    do not decode go to ``dead_letter/`` with their raw value.

    The stream reads ``requeue/`` as well, so refused documents are sent again at the next
    trigger (or the next run, if the query stops by itself) whether or not new records come.
    """
    from riverbed.operators.delivery import STATUS_SCHEMA, STREAM_BOUNDS, deliver, route_failures
    from riverbed.plans.metrics import INDEX_PREFIX, decode, metric_document
    spark = stream.sparkSession
    queue, queue_schema = os.path.join(out_path, "requeue"), f"{STATUS_SCHEMA}, route string"
    spark.createDataFrame([], queue_schema).write.mode("ignore").parquet(queue)  # a stream's folder must exist
    refused_before = (spark.readStream.schema(queue_schema).option("recursiveFileLookup", "true").parquet(queue)
                      .select(F.col("id").alias("doc_id"), F.col("payload").alias("request")))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decoded = decode(batch.where(F.col("doc_id").isNull()).drop("doc_id", "request")).persist()
        try:
            docs = decoded.where(F.col("ok")).select(
                F.col("rec_offset").cast("string").alias("doc_id"),
                F.to_json(F.struct(F.concat(F.lit(INDEX_PREFIX), "name").alias("index"),
                                   F.col("rec_offset").alias("id"),
                                   metric_document().alias("source"))).alias("request"))
            docs = docs.unionByName(batch.where(F.col("doc_id").isNotNull()).select("doc_id", "request"))
            statuses_dir = _batch_dir(os.path.join(out_path, "statuses"), batch_id)
            deliver(docs, "doc_id", "request", send_factory, **STREAM_BOUNDS).write.mode("overwrite").parquet(statuses_dir)
            routed = route_failures(spark.read.parquet(statuses_dir))
            (routed.where(F.col("route") == "requeue")
             .write.mode("overwrite").parquet(_batch_dir(queue, batch_id)))
            refused = routed.where(F.col("route") == "dead_letter").select(
                F.col("id").alias("rec_offset"), F.col("status").alias("reason"),
                F.col("payload").alias("rec_value"))
            undecoded = decoded.where(~F.col("ok")).select(
                F.col("rec_offset").cast("string").alias("rec_offset"), F.lit("undecodable").alias("reason"),
                "rec_value")
            (refused.unionByName(undecoded).write.mode("overwrite")
             .parquet(_batch_dir(os.path.join(out_path, "dead_letter"), batch_id)))
        finally:
            decoded.unpersist()

    both = stream.unionByName(refused_before, allowMissingColumns=True)
    return _start(both.writeStream.foreachBatch(write), checkpoint, trigger)


# ------------------------------------------------------------------ side output

def short_words_with_side_output(lines: DataFrame, out_path: str, checkpoint: str, seconds: int = 5,
                                 trigger: dict | None = None) -> StreamingQuery:
    """Count short words per window and report long ones, from one pass per micro-batch.

    Each batch tokenises its lines once; long-word entries go to ``side/`` and
    the batch's short-word counts per window go to ``counts/`` as a delta.
    Late lines still count: a window's total is the sum of its deltas
    (``short_word_totals``). Outputs are folders named by batch id, so a batch
    replayed after a failure replaces its own output.
    """
    from riverbed.plans.words import REJECT_PREFIX, routed

    def write(batch: DataFrame, batch_id: int) -> None:
        toks = routed(tokens(batch)).persist()
        try:
            (toks.where(F.col("route") == "side")
             .select(F.concat(F.lit(REJECT_PREFIX), "word").alias("value"))
             .write.mode("overwrite").parquet(_batch_dir(os.path.join(out_path, "side"), batch_id)))
            (window_counts(toks.where(F.col("route") == "main"), seconds)
             .write.mode("overwrite").parquet(_batch_dir(os.path.join(out_path, "counts"), batch_id)))
        finally:
            toks.unpersist()

    return _start(lines.writeStream.foreachBatch(write), checkpoint, trigger)


def short_word_totals(spark: SparkSession, out_path: str) -> DataFrame:
    deltas = spark.read.parquet(os.path.join(out_path, "counts"))
    return (deltas.groupBy("window_start", "window_end", "word")
            .agg(F.sum("count").cast("bigint").alias("count")))


# ------------------------------------------------------------------ cells to messages

def cells_to_messages(cells: DataFrame, cells_table: str, out_path: str, checkpoint: str,
                      family: str = "cf", trigger: dict | None = None) -> StreamingQuery:
    """Publish a JSON message per row whose cells changed, with a record time.

    New cells arrive on the stream (stamped with their arrival time, watermarked
    on it); each micro-batch re-reads the current cells of just the rows it
    touched from the cell table and writes their messages under its batch id.
    """
    from riverbed.plans.accounts import row_messages
    stamped = cells.withColumn("rec_time", F.current_timestamp()).withWatermark("rec_time", "0 seconds")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = batch.where(F.col("family") == family).select("row_key").distinct()
        current = spark.read.parquet(cells_table).join(touched, "row_key", "left_semi")
        times = batch.groupBy("row_key").agg(F.max("rec_time").alias("rec_time"))
        (row_messages(current, family).join(times, "row_key")
         .write.mode("overwrite").parquet(_batch_dir(out_path, batch_id)))

    return _start(stamped.writeStream.foreachBatch(write), checkpoint, trigger)


# ------------------------------------------------------------------ replay

def replay_metrics(stream: DataFrame, history: DataFrame, start_time, out_path: str, checkpoint: str,
                   source_path: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Replay a metrics topic from ``start_time`` into another topic folder.

    Start offsets per shard come from the topic as it stands (``history``, a
    batch read); the stream keeps records at or after its shard's start, also
    those with an older record time, re-encodes them as JSON and keeps the
    original record time, watermarked with no delay. Writing to the topic that
    is read is refused, since it would replay its own output.
    """
    from riverbed.plans.metrics import decoded, metric_document
    from riverbed.sources.topics import start_offsets_from_time
    if source_path and os.path.abspath(out_path) == os.path.abspath(source_path):
        raise ValueError("a replay may not write to the topic it reads")
    starts = start_offsets_from_time(history, start_time)
    # One row per shard: bounded by the topic's partition count.
    kept = (stream.withWatermark("rec_time", "0 seconds")
            .join(F.broadcast(starts), "shard").where(F.col("rec_offset") >= F.col("start_offset")))
    out = decoded(kept).select("shard", "rec_offset", "rec_time", metric_document().alias("value"))
    writer = out.writeStream.format("parquet").outputMode("append").option("path", out_path)
    return _start(writer, checkpoint, trigger)
