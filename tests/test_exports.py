"""Write-side jobs: outputs read back equal the query results."""

import glob
import gzip
import os

from pyspark.sql import functions as F

from riverbed.plans import exports, feeds, logins, messages, metrics, words
from tests.support import spark_rows


def test_publish_feeds_routes_every_line_once(spark, odd_dir, scratch):
    out = os.path.join(scratch, "feeds")
    exports.publish_feeds(spark, odd_dir, out)
    written = spark.read.parquet(out)
    topic = written.where(F.col("route") == "topic").select("line_id", "topic", "rec_key", "partition", "value")
    assert spark_rows(topic) == spark_rows(feeds.feed_lines_publish_keyed(spark, odd_dir))
    quarantine = written.where(F.col("route") == "quarantine").select(
        "line_id", F.col("topic").alias("feed"), "line", "reason")
    assert spark_rows(quarantine) == spark_rows(feeds.feed_lines_rejects(spark, odd_dir))


def test_word_count_exports(spark, small_dir, scratch):
    gz = os.path.join(scratch, "gz")
    exports.export_word_counts_gzip(spark, small_dir, gz)
    lines = sorted(line for f in glob.glob(os.path.join(gz, "*.gz")) for line in gzip.open(f, "rt").read().splitlines())
    assert lines == sorted(r.line for r in words.word_count_gzip_export(spark, small_dir).collect())
    hourly = os.path.join(scratch, "hourly")
    exports.export_word_counts_hourly(spark, small_dir, hourly)
    got = spark.read.text(hourly).select(F.col("bucket"), F.col("value").alias("line"))
    assert spark_rows(got) == spark_rows(words.word_count_hourly_folders(spark, small_dir))


def test_word_routes_one_pass(spark, small_dir, scratch):
    out = os.path.join(scratch, "routes")
    exports.export_word_routes(spark, small_dir, out)
    side = spark.read.text(os.path.join(out, "route=side"))
    assert spark_rows(side) == spark_rows(words.long_word_side_output(spark, small_dir))
    assert spark.read.text(os.path.join(out, "route=main")).count() == words.short_word_window_count(
        spark, small_dir).count()


def test_message_buckets_and_quarantine(spark, odd_dir, scratch):
    out = os.path.join(scratch, "buckets")
    exports.export_message_buckets(spark, odd_dir, out)
    got = spark.read.text(out)
    bucketed = got.where(F.col("bucket") != "quarantine").select("bucket", F.col("value").alias("line"))
    assert spark_rows(bucketed) == spark_rows(messages.message_time_buckets(spark, odd_dir).select("bucket", "line"))
    assert got.where(F.col("bucket") == "quarantine").count() == messages.message_time_quarantine(spark, odd_dir).count()


def test_metric_index_folders(spark, odd_dir, scratch):
    out = os.path.join(scratch, "indexes")
    exports.write_metric_indexes(spark, odd_dir, out)
    got = spark.read.parquet(out)
    docs = got.where(F.col("index_name") != "dead_letter").select("rec_offset", "index_name", "doc")
    assert spark_rows(docs) == spark_rows(metrics.metrics_to_name_indexes(spark, odd_dir).select("rec_offset", "index_name", "doc"))
    dead = got.where(F.col("index_name") == "dead_letter").select("rec_offset", F.col("doc").alias("rec_value"))
    assert spark_rows(dead) == spark_rows(metrics.metric_quarantine(spark, odd_dir))


def test_daily_members_upsert_keeps_other_dates(spark, small_dir, scratch):
    first, second = os.path.join(scratch, "v1"), os.path.join(scratch, "v2")
    exports.upsert_daily_members(spark, small_dir, os.path.join(scratch, "none"), first, "2026-03-02", "2026-03-16")
    merged = exports.upsert_daily_members(spark, small_dir, first, second, "2026-03-10", "2026-03-24")
    assert spark_rows(merged) == spark_rows(logins.daily_members_merge(spark, small_dir))
    assert spark.read.parquet(first).count() == 14


def test_daily_members_kept_in_place_rewrite_their_own_days_only(spark, small_dir, scratch):
    table = os.path.join(scratch, "members")
    exports.keep_daily_members(spark, small_dir, table, "2026-03-02", "2026-03-16")
    before = set(glob.glob(f"{table}/data/*/*/*.parquet"))
    merged = exports.keep_daily_members(spark, small_dir, table, "2026-03-10", "2026-03-24")
    assert spark_rows(merged.select("date", "dist_mem")) == spark_rows(logins.daily_members_merge(spark, small_dir))
    exports.keep_daily_members(spark, small_dir, table, "2026-03-05", "2026-03-06")
    after = set(glob.glob(f"{table}/data/*/*/*.parquet"))
    last = max(os.path.basename(os.path.dirname(os.path.dirname(f))) for f in after)
    assert before < after and [f for f in after if last in f and "date=2026-03-05" not in f] == []
    assert spark_rows(merged.select("date", "dist_mem")) == spark_rows(logins.daily_members_merge(spark, small_dir))


def test_partition_upserts_merge_keys_and_ignore_uncommitted_files(spark, scratch):
    from riverbed.sinks.tables import read_partitions, upsert_partitions
    table, schema = os.path.join(scratch, "t"), "part string, id int, v string"
    upsert_partitions(spark.createDataFrame([("007", 1, "a"), ("007", 2, "b"), ("8", 1, "c")], schema), table, ["part", "id"], "part")
    upsert_partitions(spark.createDataFrame([("007", 2, "B"), ("007", 3, "d")], schema), table, ["part", "id"], "part")
    # What a writer leaves that was lost before its commit.
    spark.createDataFrame([(1, "lost")], "id int, v string").write.parquet(f"{table}/data/_version=0000000009-x/part=8")
    got = read_partitions(spark, table).select("part", "id", "v")
    assert spark_rows(got) == [("007", 1, "a"), ("007", 2, "B"), ("007", 3, "d"), ("8", 1, "c")]
    upsert_partitions(spark.createDataFrame([], schema), table, ["part", "id"], "part")
    assert read_partitions(spark, table).count() == 4


def scanned_rows(df) -> int:
    """Rows that the file scan of a collected frame gave to the rest of the plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    leaves = plan.collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_reading_one_document_skips_the_other_row_groups(spark, scratch):
    from riverbed.sinks.documents import lookup_documents, write_lookup_documents
    docs = spark.range(200_000).select(F.when(F.col("id") % 2 == 0, "staff").otherwise("guests").alias("index_name"),
                                       F.col("id").cast("string").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("body"))
    path = os.path.join(scratch, "docs")
    write_lookup_documents(docs, path, row_group_bytes=256 * 1024)
    found = lookup_documents(spark, path, [("staff", "4242"), ("guests", "77"), ("staff", "77")])
    assert sorted((r.index_name, r.doc_id) for r in found.collect()) == [("guests", "77"), ("staff", "4242")]
    assert 2 <= scanned_rows(found) < 40_000
    assert scanned_rows(lookup_documents(spark, path, [("staff", "4243")])) == 0


def test_rekeyed_orders_topic(spark, small_dir, scratch):
    from riverbed.plans import shop
    out = os.path.join(scratch, "rekeyed")
    exports.write_rekeyed_orders(spark, small_dir, out)
    got = spark.read.parquet(out).select("rec_offset", F.col("rec_key").alias("item_name"), "partition",
                                         F.col("rec_value").alias("value"))
    assert spark_rows(got) == spark_rows(shop.purchase_rekey_partition(spark, small_dir))


def test_decoded_metrics_with_quarantine(spark, odd_dir, scratch):
    out = os.path.join(scratch, "decoded")
    exports.write_decoded_metrics(spark, odd_dir, out)
    got = spark.read.parquet(out)
    typed = got.where(F.col("route") == "decoded").select("rec_offset", "name", "ts_ns", "event_time", "fields", "tags")
    assert spark_rows(typed) == spark_rows(metrics.metric_decode_quarantine(spark, odd_dir))
    bad = got.where(F.col("route") == "quarantine").select("rec_offset", "rec_value")
    assert spark_rows(bad) == spark_rows(metrics.metric_quarantine(spark, odd_dir))


def test_login_range_query_text():
    from riverbed.sources.jdbc import login_range_query
    q = login_range_query("member_events", "2026-03-01", "2026-04-01")
    assert "event_time >= TIMESTAMP '2026-03-01 00:00:00'" in q and "event_kind = 'login'" in q
    assert "member_id <> -1" in q
    import pytest
    with pytest.raises(ValueError):
        login_range_query("member_events", "2026-03-01'; drop table x; --", "2026-04-01")
