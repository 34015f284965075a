"""Hand-built inputs with known answers and the awkward rows each job must handle."""

import datetime as dt
import json
from collections import Counter
from decimal import Decimal
from itertools import permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from riverbed.operators.search import bm25_scores, with_scores
from riverbed.plans import feeds, shop, staff
from riverbed.sources.delimited import (items_rows, orders_rows, parse_feed_lines, rejected_rows,
                                        users_rows)
from riverbed.sources.topics import changelog_table, read_from_time, start_offsets_from_time
from tests.support import shuffled_bytes

TOPIC = "rec_offset bigint, shard int, rec_key string, rec_value string, rec_time timestamp"
T0 = dt.datetime(2026, 3, 2)

# Producer files made up for these tests.
USERS = ["Orla, north, female, 34", "Teo, south, male, 41", "Ines, north, female, 28"]
ITEMS = ["lamp, north, light, 20.50", "rope, south, gear, 7.25"]
ORDERS = ["Orla, lamp, 2024-05-01 08:00:01, 2", "Orla, rope, 2024-05-01 08:00:02, 1", "",
          "Teo, rope, 2024-05-01 08:00:05, 4", "Ines, lamp, 2024-05-01 08:00:09, 1"]


def feed_frame(spark, extra_orders=()):
    rows, i = [], 0
    for feed, lines in (("users", USERS), ("items", ITEMS), ("orders", list(ORDERS) + list(extra_orders))):
        for line in lines:
            rows.append((i, feed, line))
            i += 1
    return spark.createDataFrame(rows, "line_id bigint, feed string, line string")


def topics_from_feed(spark, lines):
    """Publish the valid lines as keyed records and read them back as three topic logs."""
    records = feeds.keyed_records(parse_feed_lines(lines))
    logs = records.select(F.col("line_id").alias("rec_offset"), F.col("partition").alias("shard"),
                          "rec_key", F.col("value").alias("rec_value"),
                          F.lit(T0).cast("timestamp").alias("rec_time"), "topic")
    return [logs.where(F.col("topic") == t).drop("topic") for t in ("orders", "users", "items")]


def spend(spark, lines):
    orders_log, users_log, items_log = topics_from_feed(spark, lines)
    out = shop.local_spend(shop.orders(orders_log), shop.shoppers(users_log), shop.goods(items_log))
    return {r.gender: r.amount for r in out.collect()}


def test_sample_shop_spend_by_gender(spark):
    assert spend(spark, feed_frame(spark)) == {"male": Decimal("29.00"), "female": Decimal("61.50")}


def test_spend_with_varied_quantities(spark):
    # A second local order for Teo and an order for an unknown item.
    extra = ["Teo, rope, 1714550410000, 2", "Ines, kettle, 2024-05-01 08:00:30, 9"]
    got = spend(spark, feed_frame(spark, extra))
    assert got == {"male": Decimal("43.50"), "female": Decimal("61.50")}


def log(spark, rows):
    return spark.createDataFrame([(o, 0, k, v, T0 + dt.timedelta(seconds=o)) for o, k, v in rows], TOPIC)


def test_changelog_delete_reinsert_and_dirt(spark):
    rows = [
        (1, "ann", '{"name": "ann", "address": "BJ", "gender": "female", "age": 30}'),
        (2, "ann", None),                                   # delete
        (3, "ann", '{"name": "ann", "address": " SH\\t"}'),  # re-insert, partial object
        (4, "bob", '{"name": "bob", "age": "41", "x": 1}'),
        (5, "bob", "not json"),                            # ignored
        (6, None, '{"name": "nobody"}'),                   # no key: ignored
        (7, "cat", '{"name": "cat", "age": 5}'),
        (8, "cat", ""),                                    # empty value deletes
        (9, "dan", '{"name": "dan", "age": 4.5, "gender": null}'),
    ]
    got = {r.user_name: (r.address, r.gender, r.age, r.last_offset) for r in shop.shoppers(log(spark, rows)).collect()}
    assert got == {"ann": (" SH\t", None, None, 3), "bob": (None, None, 41, 4), "dan": (None, None, None, 9)}


def test_profile_patches(spark):
    rows = [
        (1, "ann", '{"name": "ann", "address": "BJ", "gender": "female", "age": 30, "vip": true}'),
        (2, "ann", '{"address": "SH", "gender": null}'),   # explicit null overwrites
        (3, "bob", '{"name": "bob", "age": 40}'),
        (4, "bob", None),                                   # delete
        (5, "bob", '{"gender": "male"}'),                  # starts from an empty profile
        (6, "cat", '{"age": 1}'),
        (7, "cat", ""),
    ]
    got = {r.user_name: (r.address, r.gender, r.age, dict(r.extra))
           for r in shop.merged_profiles(log(spark, rows)).collect()}
    assert got == {"ann": ("SH", None, 30, {"vip": "true"}), "bob": (None, "male", None, {})}


def test_feed_edge_lines(spark):
    lines = spark.createDataFrame([
        (1, "users", "Ann, BJ, female, 30"),
        (2, "users", "Ann, BJ, female"),                  # 3 fields
        (3, "users", "Ann, BJ, female, 30, x"),           # 5 fields
        (4, "users", "Ann, BJ, female, 30,"),             # trailing comma
        (5, "users", "\t \t"),                            # blank
        (6, "users", "Ann, BJ, female, 3x"),              # bad number
        (7, "items", "  pad ,  SH , pad ,  12.345  "),   # padding; rounds half up
        (8, "items", "pad, SH, pad, 1e3"),
        (9, "orders", "Ann, pad, 2016-11-11 00:00:01, 2"),
        (10, "orders", "Ann, pad, 1478822401000, 2"),
        (11, "orders", "Ann, pad, 2016-02-31 00:00:01, 2"),
        (12, "orders", ", pad, 1478822401000, 2"),
        (13, "orders", "Ann, , 1478822401000, 2"),
        (14, "users", ""),
        (15, "orders", "Ann, pad, 999999999999999999, 2"),  # no such time
    ], "line_id bigint, feed string, line string")
    c = parse_feed_lines(lines)
    assert {r.line_id for r in users_rows(c).collect()} == {1, 4}
    assert [(r.item_name, r.address, r.price) for r in items_rows(c).collect()] == [("pad", "SH", Decimal("12.35"))]
    assert {(r.line_id, r.transaction_time) for r in orders_rows(c).collect()} == {
        (9, dt.datetime(2016, 11, 11, 0, 0, 1)), (10, dt.datetime(2016, 11, 11, 0, 0, 1))}
    assert {r.line_id: r.reason for r in rejected_rows(c).collect()} == {
        2: "field_count", 3: "field_count", 6: "bad_value", 8: "bad_value", 11: "bad_value",
        12: "bad_value", 13: "bad_value", 15: "bad_value"}


def test_start_offsets_and_replay_from_time(spark):
    rows = [(o, s, None, "{}", T0 + dt.timedelta(seconds=t)) for o, s, t in [
        (1, 0, 10), (2, 0, 50), (3, 0, 40), (4, 1, 5), (5, 1, 8), (6, 2, 60)]]
    topic = spark.createDataFrame(rows, TOPIC)
    at = T0 + dt.timedelta(seconds=45)
    starts = {r.shard: r.start_offset for r in start_offsets_from_time(topic, at).collect()}
    assert starts == {0: 2, 1: 6, 2: 6}
    # Offset 3 is older than the start time but after the start offset, so it is read.
    assert sorted(r.rec_offset for r in read_from_time(topic, at).collect()) == [2, 3, 6]
    assert {r.shard: r.start_offset for r in start_offsets_from_time(topic, 0).collect()} == {0: 1, 1: 4, 2: 6}


EMPLOYEES = [
    # id, age, position, country, join date, salary
    ("1", 27, "harbour pilot", "norway", dt.date(2017, 3, 11), 10500),
    ("2", 33, "harbour pilot", "norway", dt.date(2017, 3, 12), 12500),
    ("3", 32, "senior harbour pilot", "norway", dt.date(2016, 3, 13), 11500),
    ("4", 25, "junior cook", "chile", dt.date(2016, 3, 14), 7500),
    ("5", 37, "cook manager", "chile", dt.date(2015, 3, 15), 15500),
]
REQ_SCHEMA = ("req_id bigint, index_name string, doc_id string, sent_at timestamp, full_name string, age int, "
              "position string, country string, join_date date, salary bigint")


def requests(spark, employees):
    return spark.createDataFrame(
        [(i, "staff", e[0], T0, "n" + e[0], *e[1:]) for i, e in enumerate(employees)], REQ_SCHEMA)


def test_employee_search_page(spark):
    docs = staff.index_state(requests(spark, EMPLOYEES))
    scored = with_scores(docs, "position", "harbour")
    page = [(r.rank, r.doc_id, round(r.score, 6)) for r in staff.search_page(scored, 20, 40, 0, 10).collect()]
    assert page == [(1, "1", 0.559816), (2, "2", 0.559816), (3, "3", 0.469198)]
    assert staff.search_page(scored, 20, 40, 10, 10).count() == 0
    assert bm25_scores(docs, "doc_id", "position", "nothing here").count() == 0


def test_employee_bucket_report(spark):
    report = {(r.country, r.year): (r.docs, round(r.avg_salary, 2))
              for r in staff.bucket_report(staff.index_state(requests(spark, EMPLOYEES))).collect()}
    assert report == {("norway", None): (3, 11500.0), ("norway", 2016): (1, 11500.0), ("norway", 2017): (2, 11500.0),
                      ("chile", None): (2, 11500.0), ("chile", 2015): (1, 15500.0), ("chile", 2016): (1, 7500.0)}
    # A sixth employee, a copy of the fifth under a new id, moves the chile average.
    more = EMPLOYEES + [("6",) + EMPLOYEES[4][1:]]
    report = {(r.country, r.year): (r.docs, round(r.avg_salary, 2))
              for r in staff.bucket_report(staff.index_state(requests(spark, more))).collect()}
    assert report[("chile", None)] == (3, 12833.33)


def test_empty_year_is_filled(spark):
    rows = [("1", 30, "a", "x", dt.date(2010, 5, 1), 10), ("2", 30, "a", "x", dt.date(2013, 5, 1), 20)]
    report = {(r.country, r.year): r.docs for r in staff.bucket_report(staff.index_state(requests(spark, rows))).collect()}
    assert report == {("x", None): 2, ("x", 2010): 1, ("x", 2011): 0, ("x", 2012): 0, ("x", 2013): 1}


def test_index_outcomes(spark):
    reqs = spark.createDataFrame([
        (1, "staff", "1", T0, "a", 1, None, None, None, None),
        (2, "staff", "1", T0, None, None, None, None, None, None),   # empty: dead letter
        (3, "staff", "1", T0, "b", 2, None, None, None, None),
        (4, "contractors", "1", T0, "c", 3, None, None, None, None),
        (5, "staff", "01", T0, "d", 4, None, None, None, None),      # ids compare as text
    ], REQ_SCHEMA)
    got = {r.req_id: (r.result, r.version) for r in staff.request_outcomes(reqs).collect()}
    assert got == {1: ("created", 1), 2: ("dead_letter", None), 3: ("updated", 2), 4: ("created", 1),
                   5: ("created", 1)}
    state = {(r.index_name, r.doc_id): (r.version, r.full_name) for r in staff.index_state(reqs).collect()}
    assert state[("staff", "1")] == (2, "b")


@pytest.mark.parametrize("mode", ["all", "non_null", "non_empty"])
def test_metric_encode_modes_on_edge_rows(spark, mode):
    import json
    from riverbed.plans import metrics
    # Made-up metric payloads with empty text, empty objects and nulls.
    values = ['{"name": "cpu", "timestamp": 5, "fields": {"a": "", "b": null, "c": 1}, "tags": {}}',
              '{"name": "mem", "fields": {"d": 2.50}}']
    topic = spark.createDataFrame([(i, 0, v, T0) for i, v in enumerate(values)],
                                  "rec_offset bigint, shard int, rec_value string, rec_time timestamp")
    got = {r.rec_offset: json.loads(r.json) for r in metrics.encode(topic, mode).collect()}
    if mode == "all":
        assert got[0] == {"name": "cpu", "timestamp": 5, "fields": {"a": "", "b": None, "c": 1}, "tags": {}}
        assert got[1] == {"name": "mem", "timestamp": None, "fields": {"d": 2.5}, "tags": None}
    elif mode == "non_null":
        assert got[0] == {"name": "cpu", "timestamp": 5, "fields": {"a": "", "c": 1}, "tags": {}}
        assert got[1] == {"name": "mem", "fields": {"d": 2.5}}
    else:
        assert got[0] == {"name": "cpu", "timestamp": 5, "fields": {"c": 1}}
        assert got[1] == {"name": "mem", "fields": {"d": 2.5}}


def test_typed_columns_reject_unknown_catalog_type(spark):
    from riverbed.sources.wide import typed_columns
    cells = spark.createDataFrame([("r1", "cf", "age", "42", 1), ("r1", "cf", "score", "1.5", 1)],
                                  "row_key string, family string, qualifier string, cell_value string, version bigint")
    row = typed_columns(cells, "cf", [("age", "short"), ("score", "dobule")]).first()
    assert (row.age, row.score) == (42, 1.5)
    with pytest.raises(ValueError, match="unknown catalog type"):
        typed_columns(cells, "cf", [("age", "int128")])


def test_doc_get_and_multi_get_edges(spark, small_dir):
    assert staff.staff_doc_get(spark, small_dir, "staff", "no-such-id").count() == 0
    asked = [("staff", "1"), ("contractors", "no-such-id"), ("staff", "1")]
    rows = staff.staff_doc_multi_get(spark, small_dir, asked).collect()
    assert [(r.position, r.index_name, r.doc_id, r.found) for r in rows] == [
        (0, "staff", "1", True), (1, "contractors", "no-such-id", False), (2, "staff", "1", True)]
    assert rows[0].version == rows[2].version and rows[1].version is None


def test_alerts_run_on_across_hours_and_end_at_the_next_reading(spark):
    from riverbed.plans.metrics import alert_episodes
    hour = 3_600_000_000_000
    readings = [(0.95, 0), (0.5, hour - 1_000_000), (0.91, hour), (0.99, 5 * hour), (0.92, 5 * hour + 1_000_000),
                (0.9, 9 * hour), (0.97, 9 * hour + 1_000_000), (0.96, 11 * hour)]
    log = spark.createDataFrame(
        [(i, json.dumps({"name": "cpu", "timestamp": at, "fields": {"usage": value}, "tags": {"host": "a"}}))
         for i, (value, at) in enumerate(readings)], "rec_offset bigint, rec_value string").orderBy(F.desc("rec_offset"))
    found = sorted((r.first_offset, r.readings, r.peak, r.alert_to is None) for r in alert_episodes(log).collect())
    assert found == [(2, 3, 0.99, False), (6, 2, 0.97, True)]


def test_a_shopper_with_many_items_is_compared_in_slices(spark):
    from riverbed.plans.shop import bought_together
    orders = [(s, json.dumps({"itemName": f"i{i}"})) for s, items in (("a", 12), ("b", 9), ("c", 2)) for i in range(items)]
    log = spark.createDataFrame(orders * 2, "rec_key string, rec_value string")
    whole, sliced = (sorted(map(tuple, bought_together(log, 20, size).collect())) for size in (1000, 2))
    assert whole == sliced and len(whole) == 9 * 8
    assert ("i0", 1, "i1", 3) in whole


def test_items_bought_together_whoever_counts_as_a_regular(spark, monkeypatch):
    monkeypatch.setattr(shop, "BLOCK_ORDERS", 50)
    chance = Random(3)
    baskets = {f"s{s}": chance.sample([f"i{i}" for i in range(40)], 4 + s) for s in range(14)}
    log = spark.createDataFrame([(s, json.dumps({"itemName": i})) for s, items in baskets.items() for i in items],
                                "rec_key string, rec_value string")
    counts = Counter(pair for items in baskets.values() for pair in permutations(items, 2))
    want = set()
    for item in {a for a, _ in counts}:
        partners = sorted((-n, b) for (a, b), n in counts.items() if a == item and n > 1)[:3]
        want |= {(item, rank, b, -n) for rank, (n, b) in enumerate(partners, 1)}
    for many_orders in (3, 12, 1000):
        assert set(map(tuple, shop.bought_together(log, 3, many_orders).collect())) == want


def test_a_shopper_who_buys_everything_needs_little_disk(spark):
    from riverbed.plans.shop import bought_together
    orders = [("all", json.dumps({"itemName": f"item {i}"})) for i in range(2000)]
    orders += [(f"s{i // 2}", value) for i, (_, value) in enumerate(orders)]
    before = shuffled_bytes(spark)
    found = bought_together(spark.createDataFrame(orders, "rec_key string, rec_value string")).collect()
    assert len(found) == 2000 and {r["shoppers"] for r in found} == {2}
    assert shuffled_bytes(spark) - before < 3_000_000


def test_fields_of_messages_at_any_depth():
    from riverbed.plans.messages import payload_fields
    assert payload_fields('{"a": {"b": [1, "x", [null]]}, "a.b": true, "c": 1, "c": {}}') == [
        ("a", "object"), ("a.b", "array"), ("a.b", "boolean"), ("a.b[]", "array"), ("a.b[]", "number"), ("a.b[]", "string"),
        ("a.b[][]", "null"), ("c", "object")]
    for text in (None, "", "[1]", '{"a": NaN}', '{"a": 1', "3"):
        assert payload_fields(text) == []
