"""Operators against brute force, with a hot key, ties and failing external calls."""

import gzip
import glob
import os
import random
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riverbed.operators import delivery
from riverbed.operators.lookup import Callers, LookupTimeout, async_lookup, call_all
from riverbed.operators.ordered import global_rank, max_before, running_count_by_key, with_ranges
from riverbed.plans.lookups import member_key
from riverbed.sinks.files import write_bucketed_text, write_gzip_text
from riverbed.sinks.tables import upsert
from tests.support import spark_rows


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else f"k{rng.randint(0, 200)}"
        rows.append((key, rng.randint(0, 1500), rng.randint(0, 10_000)))
    return rows, spark.createDataFrame(rows, "k string, o long, v long")


def test_global_rank_with_ties(spark, skewed):
    rows, df = skewed
    got = {(r.k, r.o, r.v, r.position) for r in global_rank(df, "o", num_ranges=7).collect()}
    orders = sorted(o for _, o, _ in rows)
    import bisect
    want = {(k, o, v, bisect.bisect_left(orders, o)) for k, o, v in rows}
    assert got == want


def test_running_count_by_key_splits_hot_key(spark, skewed):
    rows, df = skewed
    got = sorted((r.k, r.o, r.v, r.n) for r in running_count_by_key(df, ["k"], "o", "n", num_ranges=9).collect())
    want = sorted((k, o, v, sum(1 for k2, o2, _ in rows if k2 == k and o2 <= o)) for k, o, v in rows)
    assert got == want


def test_max_before(spark, skewed):
    rows, df = skewed
    got = {(r.k, r.o, r.v, r.m) for r in max_before(df, "o", "v", "m", num_ranges=5).collect()}
    want = set()
    for k, o, v in rows:
        prior = [v2 for _, o2, v2 in rows if o2 < o]
        want.add((k, o, v, max(prior) if prior else None))
    assert got == want


def test_member_key_rule():
    assert [member_key(v) for v in (7, -1, 0, 10, -23, None)] == ["key-7", "key--1", "key-0", "key-0", "key--3", None]


def test_ordered_lookup_keeps_order_and_drops_misses(spark):
    df = spark.range(0, 500, numPartitions=3).select(F.col("id").alias("v"))

    def slow_lookup(v):
        time.sleep(0.001 * (v % 5))
        return None if v % 7 == 0 else f"x{v}"

    out = async_lookup(df, "v", slow_lookup, "r", StringType(), max_in_flight=8, ordered=True)
    got = [(r.v, r.r) for r in out.collect()]
    assert got == [(v, f"x{v}") for v in range(500) if v % 7]


def test_unordered_lookup_same_rows(spark):
    df = spark.range(0, 300, numPartitions=2).select(F.col("id").alias("v"))
    out = async_lookup(df, "v", member_key, "r", StringType(), ordered=False)
    assert sorted((r.v, r.r) for r in out.collect()) == [(v, member_key(v)) for v in range(300)]


def test_lookup_timeout_fails_the_job(spark):
    df = spark.range(0, 3, numPartitions=1).select(F.col("id").alias("v"))

    def stuck(v):
        time.sleep(2.0)
        return "late"

    with pytest.raises(Exception, match="LookupTimeout|longer than"):
        async_lookup(df, "v", stuck, "r", StringType(), timeout_s=0.2).collect()
    assert issubclass(LookupTimeout, RuntimeError)


def test_lookup_error_fails_the_job(spark):
    df = spark.range(0, 3, numPartitions=1).select(F.col("id").alias("v"))

    def broken(v):
        raise ValueError("service down")

    with pytest.raises(Exception, match="service down"):
        async_lookup(df, "v", broken, "r", StringType()).collect()


def test_batches_respect_rows_and_bytes():
    sizes = [10, 10, 10, 50, 10, 200, 10]
    assert delivery.plan_batches(sizes, max_rows=2, max_bytes=60) == [[0, 1], [2, 3], [4], [5], [6]]
    assert delivery.plan_batches(sizes, max_rows=2, max_bytes=59) == [[0, 1], [2], [3], [4], [5], [6]]
    assert delivery.plan_batches([], 5, 5) == []


def test_retries_with_backoff_then_success():
    calls, sleeps = [], []

    def send(batch):
        calls.append(list(batch))
        # Refuses everything but the first row for overload on the first two calls.
        if len(calls) <= 2:
            return ["ok"] + ["overload"] * (len(batch) - 1)
        return ["ok"] * len(batch)

    out = delivery.deliver_partition(["a", "b", "c"], ["1", "2", "3"], send, max_rows=10, max_bytes=100,
                                     max_retries=3, base_delay_s=0.1, backoff="exponential", sleep=sleeps.append)
    assert out == [("a", 0, 1, "ok"), ("b", 0, 2, "ok"), ("c", 0, 3, "ok")]
    assert sleeps == [0.1, 0.2]


def test_retries_used_up_and_oversized_row():
    out = delivery.deliver_partition(["a", "b"], ["1", "x" * 50], lambda b: ["overload"] * len(b), max_rows=10,
                                     max_bytes=20, max_retries=2, base_delay_s=0.002, backoff="constant",
                                     sleep=lambda s: None)
    assert out == [("a", 0, 3, "overload"), ("b", 1, 3, "overload")]


def test_delivery_fills_batches_across_the_blocks_a_worker_reads(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "100")
    try:
        df = spark.range(0, 250, 1, 1).select("id", F.lit("{}").alias("doc"))
        statuses = delivery.deliver(df, "id", "doc", lambda: lambda batch: ["ok"] * len(batch), max_rows=80).collect()
    finally:
        spark.conf.set(key, before)
    assert [int(r.id) for r in statuses] == list(range(250))
    assert [r.batch_no for r in statuses] == [i // 80 for i in range(250)]
    assert {r.payload for r in statuses} == {None}


def test_delivery_statuses_and_routing(spark):
    df = spark.createDataFrame([(i, "{}" if i % 10 == 0 else f'{{"n": {i}}}') for i in range(100)],
                               "id long, doc string")
    from tests.support import BoundedIndexReceiver
    statuses = delivery.deliver(df, "id", "doc", lambda: BoundedIndexReceiver(capacity=5), max_rows=8,
                                max_retries=1, base_delay_s=0.0, backoff="constant")
    got = {int(r.id): r.status for r in statuses.collect()}
    assert len(got) == 100
    assert {s for i, s in got.items() if i % 10 == 0} == {"parse_error"}
    routed = {r.status: r.route for r in delivery.route_failures(statuses).collect()}
    assert routed.get("parse_error") == "dead_letter"
    assert routed.get("overload", "requeue") == "requeue"


def test_hard_failure_fails_the_job(spark):
    statuses = spark.createDataFrame([("1", 0, 1, "ok", None), ("2", 0, 1, "mapping conflict", "{}")], delivery.STATUS_SCHEMA)
    with pytest.raises(Exception, match="receiver failed row 2"):
        delivery.route_failures(statuses).collect()
    with pytest.raises(Exception, match="receiver failed row 2"):
        delivery.route_failures(statuses).count()


def test_gzip_text_round_trip(spark, scratch):
    lines = spark.createDataFrame([("the 3",), ("of 2",)], "line string")
    out = os.path.join(scratch, "gz")
    write_gzip_text(lines, out)
    files = glob.glob(os.path.join(out, "*.gz"))
    assert files
    text = sorted(line for f in files for line in gzip.open(f, "rt").read().splitlines())
    assert text == ["of 2", "the 3"]


def test_bucketed_text_folders(spark, scratch):
    lines = spark.createDataFrame([("2026-03-02--00", "a\t1"), ("2026-03-02--01", "b\t2"), ("2026-03-02--00", "c\t3")],
                                  "bucket string, line string")
    out = os.path.join(scratch, "buckets")
    write_bucketed_text(lines, out, roll_bytes=4)
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "bucket=*")))
    assert folders == ["bucket=2026-03-02--00", "bucket=2026-03-02--01"]
    first = sorted(line for f in glob.glob(os.path.join(out, "bucket=2026-03-02--00", "part-*"))
                   for line in open(f).read().splitlines())
    assert first == ["a\t1", "c\t3"]
    assert len(glob.glob(os.path.join(out, "bucket=2026-03-02--00", "part-*"))) == 2


def test_upsert_is_idempotent(spark):
    old = spark.createDataFrame([("d1", "1"), ("d2", "2")], "date string, dist_mem string")
    new = spark.createDataFrame([("d2", "9"), ("d3", "3")], "date string, dist_mem string")
    once = upsert(old, new, ["date"])
    twice = upsert(once, new, ["date"])
    assert sorted(once.collect()) == sorted(twice.collect()) == [("d1", "1"), ("d2", "9"), ("d3", "3")]


def test_ordered_enrichment_leaves_in_input_order(spark, odd_dir):
    from riverbed.plans import lookups
    rows = lookups.member_key_enrich_ordered(spark, odd_dir).collect()
    positions = [r.position for r in rows]
    assert rows and all(a <= b for a, b in zip(positions, positions[1:]))
    assert [r.event_id for r in rows] == sorted(r.event_id for r in rows)


@pytest.mark.parametrize("ordered", [True, False])
def test_one_hung_call_fails_at_its_own_deadline(ordered):
    def lookup(key):
        time.sleep(30 if key == 5 else 0.01)
        return key

    callers = Callers(lookup, 8)
    began = time.monotonic()
    with pytest.raises(LookupTimeout, match="row 5"):
        call_all(list(range(100_000)), callers, 0.5, ordered)
    assert time.monotonic() - began < 2
    callers.stop()


def test_an_outlier_leaves_ranges_balanced(spark):
    df = spark.range(1000).union(spark.createDataFrame([(10 ** 15,)], "id long"))
    sizes = [r["count"] for r in with_ranges(df, "id", 8).groupBy("_range").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 200


def test_ranked_rows_need_one_full_shuffle(spark):
    ranked = global_rank(spark.range(1000).select(F.col("id")), "id", num_ranges=8)
    assert [r.id for r in ranked.collect()] == list(range(1000))
    plan = ranked._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("rangepartitioning") == 1
    # The other exchange carries one row per range.
    assert plan.count("hashpartitioning") == 1


def test_stored_postings_score_like_a_whole_search(spark, small_dir, scratch):
    from riverbed.operators.search import bm25_scores, search_index
    from riverbed.plans import exports, staff
    path = os.path.join(scratch, "index")
    exports.index_positions(spark, small_dir, path)
    found = search_index(spark, path, ["Senior software, software", "nothing-like-this", ""])
    assert {row["query"] for row in found.select("query").distinct().collect()} == {"Senior software, software"}
    want = bm25_scores(staff.staff_documents(spark, small_dir), "doc_id", "position", "senior software")
    assert spark_rows(found.select("doc_id", "score")) == spark_rows(want)
    # Only the folders of the query's own terms are read.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan or "PartitionFilters: [bucket" in plan
