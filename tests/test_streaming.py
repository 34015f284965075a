"""Streaming jobs over files: equal to the batch jobs, also after a stop and restart."""

import glob
import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riverbed.plans import lookups, metrics, shop
from riverbed.streaming import jobs, results
from riverbed.streaming import shop as shop_streams
from riverbed.streaming.sources import (EVENTS_SCHEMA, VERSE_SCHEMA, keyed_topic_stream,
                                        metric_topic_stream, parquet_stream)
from tests.support import assert_same, spark_rows


def split_table(data_dir, name, order_col, parts, out_dir):
    """Write a table as ``parts`` files in ``order_col`` order; return their paths in order."""
    table = pq.read_table(os.path.join(data_dir, f"{name}.parquet")).sort_by(order_col)
    os.makedirs(out_dir, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        paths.append((path, table.slice(i * size, size)))
    return paths


def land(paths, upto):
    """Write the first ``upto`` files that are not there yet, each with a later
    modification time than the one before, as the file source reads oldest first."""
    for i, (path, chunk) in enumerate(paths[:upto]):
        if not os.path.exists(path):
            pq.write_table(chunk, path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_metric_ingest_resumes_exactly_once(spark, small_dir, scratch):
    src = os.path.join(scratch, "src")
    files = split_table(small_dir, "metric_points", "rec_offset", 3, src)
    out, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    land(files, 2)
    jobs.ingest_metric_topic(metric_topic_stream(spark, src, max_files_per_trigger=1), out, ckpt).awaitTermination()
    land(files, 3)
    jobs.ingest_metric_topic(metric_topic_stream(spark, src), out, ckpt).awaitTermination()
    jobs.ingest_metric_topic(metric_topic_stream(spark, src), out, ckpt).awaitTermination()
    got = spark.read.parquet(out).select("rec_offset", "shard", "rec_value", "rec_time", "ingest_date")
    assert spark_rows(got) == spark_rows(metrics.metric_topic_ingest(spark, small_dir))


def test_changelog_state_matches_batch_snapshot(spark, odd_dir, scratch):
    src = os.path.join(scratch, "src")
    files = split_table(odd_dir, "shopper_log", "rec_offset", 4, src)
    changes, ckpt = os.path.join(scratch, "changes"), os.path.join(scratch, "ckpt")
    land(files, 2)
    jobs.changelog_updates(keyed_topic_stream(spark, src, max_files_per_trigger=1), changes, ckpt).awaitTermination()
    land(files, 4)
    jobs.changelog_updates(keyed_topic_stream(spark, src, max_files_per_trigger=1), changes, ckpt).awaitTermination()
    snapshot = jobs.changelog_snapshot(spark, changes).select("rec_key", "last_offset")
    want = shop.shopper_changelog_snapshot(spark, odd_dir).select("user_name", "last_offset")
    assert spark_rows(snapshot) == spark_rows(want)


def test_word_count_stream_keeps_closed_windows(spark, small_dir, scratch):
    src = os.path.join(scratch, "src")
    files = split_table(small_dir, "verse_lines", "line_id", 4, src)
    land(files, 4)
    ckpt = os.path.join(scratch, "ckpt")
    name = "word_counts_" + os.path.basename(scratch).replace("-", "_")
    delay = "20 minutes"
    q = jobs.word_count_console(parquet_stream(spark, src, VERSE_SCHEMA, max_files_per_trigger=1), ckpt,
                                delay=delay, sink="memory", query_name=name)
    q.awaitTermination()
    got = spark.table(name)
    lines = spark.read.parquet(os.path.join(small_dir, "verse_lines.parquet"))
    last = lines.agg(F.max("arrived_at")).first()[0]
    from riverbed.plans import words
    batch = words.windowed_word_count(spark, small_dir)
    closed = batch.where(F.col("window_end") <= F.lit(last) - F.expr(f"INTERVAL {delay}"))
    assert got.count() > 0
    assert spark_rows(got) == spark_rows(closed)


def test_spend_changelog_equals_batch_after_restart(spark, small_dir, scratch):
    dirs = {n: os.path.join(scratch, n) for n in ("users", "items", "orders")}
    users = split_table(small_dir, "shopper_log", "rec_offset", 2, dirs["users"])
    items = split_table(small_dir, "goods_log", "rec_offset", 2, dirs["items"])
    orders = split_table(small_dir, "purchase_log", "rec_offset", 3, dirs["orders"])
    os.makedirs(dirs["orders"], exist_ok=True)
    state, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")

    def run():
        shop_streams.local_spend_changelog(
            spark, keyed_topic_stream(spark, dirs["users"]), keyed_topic_stream(spark, dirs["items"]),
            keyed_topic_stream(spark, dirs["orders"], max_files_per_trigger=1), state, ckpt).awaitTermination()

    land(users, 2)
    land(items, 2)
    run()
    land(orders, 1)
    run()
    land(orders, 3)
    run()
    run()
    assert spark_rows(shop_streams.spend_totals(spark, state)) == spark_rows(shop.local_spend_by_gender(spark, small_dir))


def test_lookup_counts_resume_without_double_counting(spark, small_dir, scratch):
    src = os.path.join(scratch, "src")
    files = split_table(small_dir, "member_events", "event_id", 2, src)
    out, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    land(files, 1)
    jobs.lookup_counts(parquet_stream(spark, src, EVENTS_SCHEMA), out, ckpt).awaitTermination()
    land(files, 2)
    jobs.lookup_counts(parquet_stream(spark, src, EVENTS_SCHEMA), out, ckpt).awaitTermination()
    assert spark_rows(jobs.latest_counts(spark, out)) == spark_rows(lookups.async_key_lookup_count(spark, small_dir))


def test_publish_refuses_its_own_input(spark, small_dir, scratch):
    msgs = os.path.join(small_dir, "channel_messages.parquet")
    members = spark.createDataFrame([("idx-billing",)], "member string")
    with pytest.raises(ValueError):
        jobs.publish_watched(spark.readStream.schema("msg_id bigint, channel string, payload string, "
                                                     "received_at timestamp").parquet(msgs),
                             members, "watched", msgs, os.path.join(scratch, "ckpt"), source_path=msgs)


def test_metric_windows_stream(spark, small_dir, scratch):
    src = os.path.join(scratch, "src")
    files = split_table(small_dir, "metric_points", "rec_offset", 4, src)
    land(files, 4)
    out, ckpt = os.path.join(scratch, "windows"), os.path.join(scratch, "ckpt")
    stream = metric_topic_stream(spark, src)
    jobs.append_windows(jobs.metric_record_windows(stream, delay="3 hours"), out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    batch = metrics.metric_window_record_time(spark, small_dir)
    last = spark.read.parquet(os.path.join(small_dir, "metric_points.parquet")).agg(F.max("rec_time")).first()[0]
    closed = batch.where(F.col("window_end") <= F.lit(last) - F.expr("INTERVAL 3 HOURS"))
    assert got.count() > 0
    assert spark_rows(got) == spark_rows(closed)


def test_metrics_to_indexes_stream(spark, small_dir, scratch):
    from tests.support import BoundedIndexReceiver
    src = os.path.join(scratch, "src")
    land(split_table(small_dir, "metric_points", "rec_offset", 2, src), 2)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    jobs.metrics_to_indexes(metric_topic_stream(spark, src), out, ckpt,
                            lambda: BoundedIndexReceiver(capacity=1000)).awaitTermination()
    statuses = spark.read.parquet(os.path.join(out, "statuses"))
    decoded = metrics.metrics_to_name_indexes(spark, small_dir)
    assert statuses.where(F.col("status") == "ok").count() == decoded.count()
    dead = spark.read.parquet(os.path.join(out, "dead_letter"))
    assert dead.count() == metrics.metric_quarantine(spark, small_dir).count()


def test_short_words_and_side_output_one_pass(spark, small_dir, scratch):
    from riverbed.plans import words
    src = os.path.join(scratch, "src")
    files = split_table(small_dir, "verse_lines", "line_id", 3, src)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    land(files, 2)
    jobs.short_words_with_side_output(parquet_stream(spark, src, VERSE_SCHEMA), out, ckpt).awaitTermination()
    land(files, 3)
    jobs.short_words_with_side_output(parquet_stream(spark, src, VERSE_SCHEMA), out, ckpt).awaitTermination()
    assert spark_rows(jobs.short_word_totals(spark, out)) == spark_rows(words.short_word_window_count(spark, small_dir))
    side = spark.read.parquet(os.path.join(out, "side")).select("value")
    assert spark_rows(side) == spark_rows(words.long_word_side_output(spark, small_dir))


def test_hourly_word_folders_stream(spark, small_dir, scratch):
    from riverbed.plans import words
    src = os.path.join(scratch, "src")
    land(split_table(small_dir, "verse_lines", "line_id", 3, src), 3)
    out, ckpt = os.path.join(scratch, "hourly"), os.path.join(scratch, "ckpt")
    delay = "20 minutes"
    jobs.word_count_hourly_folders(parquet_stream(spark, src, VERSE_SCHEMA, max_files_per_trigger=1), out, ckpt,
                                   delay=delay).awaitTermination()
    got = spark.read.text(out).select("bucket", F.col("value").alias("line"))
    last = spark.read.parquet(os.path.join(small_dir, "verse_lines.parquet")).agg(F.max("arrived_at")).first()[0]
    counts = words.windowed_word_count(spark, small_dir).where(
        F.col("window_end") <= F.lit(last) - F.expr(f"INTERVAL {delay}"))
    want = counts.select(F.date_format("window_start", "yyyy-MM-dd--HH").alias("bucket"),
                         F.concat_ws("\t", "word", F.col("count").cast("string")).alias("line"))
    assert spark_rows(got) == spark_rows(want)


def test_publish_watched_stream(spark, odd_dir, scratch):
    from riverbed.plans import messages
    from riverbed.streaming.sources import MESSAGES_SCHEMA
    src = os.path.join(odd_dir, "channel_messages.parquet")
    members = spark.read.parquet(os.path.join(odd_dir, "watch_sets.parquet")).where(
        F.col("set_name") == "audit-watch").select("member")
    out, ckpt = os.path.join(scratch, "watched"), os.path.join(scratch, "ckpt")
    jobs.publish_watched(parquet_stream(spark, src, MESSAGES_SCHEMA), members, "watched", out, ckpt,
                         source_path=src).awaitTermination()
    assert spark_rows(spark.read.parquet(out)) == spark_rows(messages.indexed_message_publish(spark, odd_dir))


def test_cells_to_messages_stream(spark, small_dir, scratch):
    from riverbed.plans import accounts
    src = os.path.join(scratch, "src")
    land(split_table(small_dir, "account_cells", "version", 2, src), 2)
    out, ckpt = os.path.join(scratch, "messages"), os.path.join(scratch, "ckpt")
    schema = "row_key string, family string, qualifier string, cell_value string, version bigint"
    jobs.cells_to_messages(parquet_stream(spark, src, schema, max_files_per_trigger=1), src, out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    latest = got.groupBy("row_key").agg(F.max_by("value", "batch").alias("value"))
    assert spark_rows(latest) == spark_rows(accounts.wide_cells_to_messages(spark, small_dir))
    assert got.where(F.col("rec_time").isNull()).count() == 0


def test_replay_stream_equals_batch(spark, small_dir, scratch):
    import json
    src = os.path.join(scratch, "src")
    land(split_table(small_dir, "metric_points", "rec_offset", 3, src), 3)
    out, ckpt = os.path.join(scratch, "replayed"), os.path.join(scratch, "ckpt")
    history = spark.read.parquet(src)
    jobs.replay_metrics(metric_topic_stream(spark, src), history, "2026-03-16 00:00:00", out, ckpt,
                        source_path=src).awaitTermination()
    got = {r.rec_offset: (r.shard, r.rec_time, json.loads(r.value)) for r in spark.read.parquet(out).collect()}
    want = {r.rec_offset: (r.shard, r.rec_time, json.loads(r.value))
            for r in metrics.metrics_replay_from_time(spark, small_dir, "2026-03-16 00:00:00").collect()}
    assert got == want
    with pytest.raises(ValueError):
        jobs.replay_metrics(metric_topic_stream(spark, src), history, 0, src, ckpt, source_path=src)


def test_payload_time_windows_stream(spark, small_dir, scratch):
    src = os.path.join(scratch, "src")
    land(split_table(small_dir, "metric_points", "rec_offset", 3, src), 3)
    out, ckpt = os.path.join(scratch, "windows"), os.path.join(scratch, "ckpt")
    delay = "4 hours"
    jobs.append_windows(jobs.metric_payload_windows(metric_topic_stream(spark, src, max_files_per_trigger=1),
                                                    delay=delay), out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    batch = metrics.metric_window_payload_time(spark, small_dir)
    last = batch.agg(F.max("window_end")).first()[0]
    points = metrics.timed_points(spark.read.parquet(os.path.join(small_dir, "metric_points.parquet")))
    top = points.agg(F.max("event_time")).first()[0]
    closed = batch.where(F.col("window_end") <= F.lit(top) - F.expr(f"INTERVAL {delay}"))
    assert last is not None and got.count() > 0
    assert spark_rows(got) == spark_rows(closed)


def test_time_modes(spark):
    from riverbed.streaming.sources import with_time_mode
    df = spark.createDataFrame([(1, "a b", None)], "line_id bigint, line string, arrived_at timestamp")
    assert with_time_mode(df, "processing").first().arrived_at is not None
    assert with_time_mode(df, "event").first().arrived_at is None
    with pytest.raises(ValueError):
        with_time_mode(df, "event_time")


def test_streams_on_odd_tables(spark, odd_dir, scratch):
    src = os.path.join(scratch, "metrics")
    land(split_table(odd_dir, "metric_points", "rec_offset", 3, src), 3)
    out, ckpt = os.path.join(scratch, "raw"), os.path.join(scratch, "ckpt-raw")
    jobs.ingest_metric_topic(metric_topic_stream(spark, src, max_files_per_trigger=1), out, ckpt).awaitTermination()
    got = spark.read.parquet(out).select("rec_offset", "shard", "rec_value", "rec_time", "ingest_date")
    assert spark_rows(got) == spark_rows(metrics.metric_topic_ingest(spark, odd_dir))
    cells, ckpt2 = os.path.join(scratch, "cells"), os.path.join(scratch, "ckpt-cells")
    jobs.metric_cells(metric_topic_stream(spark, src), cells, ckpt2).awaitTermination()
    got = spark.read.parquet(cells).select("row_key", "family", "qualifier", "value")
    want = metrics.metrics_to_wide_cells(spark, odd_dir).select("row_key", "family", "qualifier", "value")
    assert spark_rows(got) == spark_rows(want)


def test_totals_follow_changed_profiles_and_write_only_changes(spark, small_dir, scratch):
    dirs = {n: os.path.join(scratch, n) for n in ("users", "items", "orders")}
    items = split_table(small_dir, "goods_log", "rec_offset", 3, dirs["items"])
    users = split_table(small_dir, "shopper_log", "rec_offset", 4, dirs["users"])
    orders = split_table(small_dir, "purchase_log", "rec_offset", 4, dirs["orders"])
    state, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")

    def run():
        shop_streams.local_spend_changelog(
            spark, *(keyed_topic_stream(spark, dirs[n]) for n in ("users", "items", "orders")),
            state, ckpt, merge_every=2).awaitTermination()

    for arrived in range(1, 5):
        # Profiles and prices change after orders have been counted; a restart follows every batch.
        for topic in (users, items, orders):
            land(topic, arrived)
        run()
    assert spark_rows(shop_streams.spend_totals(spark, state)) == spark_rows(shop.local_spend_by_gender(spark, small_dir))
    one = pq.read_table(os.path.join(small_dir, "purchase_log.parquet")).sort_by("rec_offset").slice(20, 1)
    land(orders + [(os.path.join(dirs["orders"], "part-one.parquet"), one)], 5)
    run()
    written = {name: spark.read.parquet(os.path.join(state, name, "changes", "batch=4")).count()
               for name in ("users", "items", "orders", "totals")}
    assert written["users"] == written["items"] == 0 and written["orders"] == 1 and written["totals"] <= 1


def topic_rows(spark, path, rows):
    """Append records (offset, key, value, minute) to a topic folder. Names and values are made up for the test."""
    (spark.createDataFrame([(offset, 0, key, value, f"2026-03-02 10:{minute:02d}:00") for offset, key, value, minute in rows],
                           "rec_offset long, shard int, rec_key string, rec_value string, rec_time string")
     .withColumn("rec_time", F.col("rec_time").cast("timestamp")).coalesce(1).write.mode("append").parquet(path))


def test_orders_keep_the_profile_of_their_time(spark, scratch):
    paths = [os.path.join(scratch, name) for name in ("users", "items", "orders")]
    state, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")

    def run():
        shop_streams.purchases_at_arrival(spark, *(keyed_topic_stream(spark, path) for path in paths), state, ckpt).awaitTermination()
        rows = shop_streams.enriched_purchases(spark, state).orderBy("rec_offset").collect()
        return [(row.rec_offset, row.user_address, row.item_offset, row.amount and float(row.amount)) for row in rows]

    order = '{"itemName":"cup","quantity":2}'
    topic_rows(spark, paths[0], [(1, "ann", '{"address":"Oslo"}', 1), (2, "ann", '{"address":"Rome"}', 5)])
    topic_rows(spark, paths[1], [(1, "cup", '{"price":1.5}', 1)])
    topic_rows(spark, paths[2], [(1, "ann", order, 0), (2, "ann", order, 4), (3, "ann", order, 5), (4, None, order, 6)])
    first = [(1, None, None, None), (2, "Oslo", 1, 3.0), (3, "Rome", 1, 3.0), (4, None, 1, 3.0)]
    assert run() == first
    # The profile is deleted and the price changes before two more orders; one of them is late.
    topic_rows(spark, paths[0], [(3, "ann", None, 8)])
    topic_rows(spark, paths[1], [(2, "cup", "not JSON", 7), (3, "cup", '{"price":"2"}', 8)])
    topic_rows(spark, paths[2], [(5, "ann", order, 9), (6, "ann", order, 2)])
    assert run() == run() == [*first, (5, None, 3, 4.0), (6, "Oslo", 1, 3.0)]


def test_enrichment_reads_orders_that_are_parsed_once(spark, scratch, monkeypatch):
    paths = [os.path.join(scratch, name) for name in ("users", "items", "orders")]
    topic_rows(spark, paths[0], [(1, None, '{"address":"Bonn"}', 1), (2, "ann", '{"address":"Oslo"}', 1)])
    topic_rows(spark, paths[1], [(1, "cup", '{"price":1.5}', 1), (2, "mug", "", 1)])
    order = '{"itemName":"cup","quantity":2}'
    # A record that comes twice stays two orders; values that are no JSON object are none.
    topic_rows(spark, paths[2], [(1, "ann", order, 2), (1, "ann", order, 2), (2, None, '{"itemName":"mug"}', 2), (3, "ann", "{}", 2),
                                 (4, "ann", None, 2), (5, "ann", "", 2), (6, "ann", "[1]", 2)])
    kept, enrich = [], shop_streams.enrich_at_arrival

    def watched(placed, *records):
        kept.append(placed.storageLevel.useMemory)
        return enrich(placed, *records)

    monkeypatch.setattr(shop_streams, "enrich_at_arrival", watched)
    state = os.path.join(scratch, "state")
    shop_streams.purchases_at_arrival(spark, *(keyed_topic_stream(spark, path) for path in paths), state,
                                      os.path.join(scratch, "ckpt")).awaitTermination()
    rows = shop_streams.enriched_purchases(spark, state).orderBy("rec_offset").collect()
    assert kept == [True]
    assert [(row.rec_offset, row.user_address, row.item_offset, row.amount and float(row.amount)) for row in rows] == [
        (1, "Oslo", 1, 3.0), (1, "Oslo", 1, 3.0), (2, None, None, None), (3, "Oslo", None, None)]


def test_totals_go_through_all_orders_once_per_batch(spark, scratch, monkeypatch):
    paths = [os.path.join(scratch, name) for name in ("users", "items", "orders")]
    state, read, lines = os.path.join(scratch, "state"), [], shop_streams.spend_lines

    def watched(pairs, users, items):
        read.append([[file.split("/state/")[1].rsplit("/", 1)[0] for file in rows.inputFiles()] for rows in (pairs, users, items)])
        return lines(pairs, users, items)

    def run():
        shop_streams.local_spend_changelog(spark, *(keyed_topic_stream(spark, path) for path in paths), state,
                                           os.path.join(scratch, "ckpt")).awaitTermination()
        return [(row.gender, str(row.amount)) for row in shop_streams.spend_totals(spark, state).collect()]

    monkeypatch.setattr(shop_streams, "spend_lines", watched)
    order = '{"itemName":"cup","quantity":2}'
    topic_rows(spark, paths[0], [(1, "ann", '{"address":"Oslo","gender":"f"}', 1), (2, None, '{"address":"Oslo","gender":"m"}', 1)])
    topic_rows(spark, paths[1], [(1, "cup", '{"address":"Oslo","price":1.5}', 1)])
    # A record that comes twice counts twice; the others have no shopper, no item or no JSON object.
    topic_rows(spark, paths[2], [(1, "ann", order, 2), (1, "ann", order, 2), (2, None, order, 2), (3, "ann", "{}", 2), (4, "ann", "", 2)])
    assert run() == [("f", "6.00")]
    # The first batch has no earlier state to pick from, so its orders are read for their values only.
    assert [{*files} for files in read[0]] == [{"orders/changes/batch=0"}, {"users/changes/batch=0"}, {"items/changes/batch=0"}]
    topic_rows(spark, paths[1], [(2, "cup", '{"address":"Oslo","price":"2"}', 3)])
    topic_rows(spark, paths[2], [(5, "ann", '{"itemName":"cup","quantity":1}', 4)])
    assert run() == [("f", "10.00")]
    assert not any("orders/changes/batch=0" in files for rows in read[1:] for files in rows)


def test_refused_documents_arrive_without_new_records(spark, scratch):
    src, sent = os.path.join(scratch, "src"), os.path.join(scratch, "sent")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    os.makedirs(sent)

    def sender():
        def send(payloads):
            # Made up for the test: the receiver is full until the file "room" exists.
            if not os.path.exists(os.path.join(sent, "room")):
                return ["overload"] * len(payloads)
            with open(os.path.join(sent, f"{os.getpid()}-{time.time_ns()}"), "w") as file:
                file.write("\n".join(payloads))
            return ["ok"] * len(payloads)
        return send

    (spark.createDataFrame([(1, 0, '{"name":"cpu1"}', None)], "rec_offset long, shard int, rec_value string, rec_time timestamp")
     .write.parquet(src))
    query = jobs.metrics_to_indexes(metric_topic_stream(spark, src), out, ckpt, sender, trigger={"processingTime": "1 second"})
    try:
        deadline = time.time() + 120
        while not glob.glob(os.path.join(out, "requeue", "batch=0", "*.parquet")) and time.time() < deadline:
            time.sleep(0.2)
        assert not glob.glob(os.path.join(sent, "*-*"))
        open(os.path.join(sent, "room"), "w").close()
        while not glob.glob(os.path.join(sent, "*-*")) and time.time() < deadline:
            time.sleep(0.2)
    finally:
        query.stop()
    assert "cpu1" in "".join(open(f).read() for f in glob.glob(os.path.join(sent, "*-*")))


def test_text_files_stream_across_a_restart(spark, scratch):
    from riverbed.streaming.sources import text_lines_stream
    src, out, ckpt = (os.path.join(scratch, n) for n in ("text", "out", "ckpt"))
    os.makedirs(src)
    for name, text in (("a", "one two\n\n"), ("b", "two longword\n")):
        with open(os.path.join(src, name), "w") as file:
            file.write(text)
        jobs.short_words_with_side_output(text_lines_stream(spark, src), out, ckpt).awaitTermination()
    totals = jobs.short_word_totals(spark, out).groupBy("word").agg(F.sum("count")).collect()
    assert {tuple(r) for r in totals} == {("one", 1), ("two", 2)}
    assert [r.value for r in spark.read.parquet(os.path.join(out, "side")).collect()] == ["rejected:longword"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_streamed_results_equal_batch(spark, small_dir, folder):
    from riverbed.plans import words
    data = os.path.join(os.path.dirname(small_dir), folder)
    spend = shop.local_spend_by_gender(spark, data).select("gender", F.col("amount").cast("string"))
    assert spark_rows(results.local_spend_changelog(spark, data)) == spark_rows(spend)
    assert_same(results.purchase_enrichment_at_arrival(spark, data), data, results.PURCHASE_AT_ARRIVAL_SQL)
    assert spark_rows(results.shopper_snapshot_stream(spark, data)) == spark_rows(shop.shopper_changelog_snapshot(spark, data))
    assert_same(results.word_count_stream_closed_windows(spark, data), data, results.CLOSED_WINDOWS_SQL)
    both = results.short_word_side_output_stream(spark, data)
    counts = both.where("route = 'count'").select("window_start", "window_end", F.col("value").alias("word"), "count")
    assert spark_rows(counts) == spark_rows(words.short_word_window_count(spark, data))
    assert spark_rows(both.where("route = 'rejected'").select("value")) == spark_rows(words.long_word_side_output(spark, data))
