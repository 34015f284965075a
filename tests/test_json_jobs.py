"""JSON and key-hash jobs against plain-Python statements of their rules, on the odd tables."""

import datetime as dt
import json
import re

import duckdb

from riverbed.plans import feeds, messages, metrics, shop
from tests import brute


def _rows(data_dir, table, cols):
    con = duckdb.connect()
    try:
        return con.execute(f"SELECT {cols} FROM read_parquet('{data_dir}/{table}.parquet')").fetchall()
    finally:
        con.close()


def test_keyed_partition_assign(spark, odd_dir):
    got = {r.rec_offset: (r.rec_key, r.partition) for r in shop.keyed_partition_assign(spark, odd_dir).collect()}
    want = {off: (key, brute.partition(key)) for off, key in _rows(odd_dir, "shopper_log", "rec_offset, rec_key")}
    assert got == want


def test_partition_of_unusual_keys(spark):
    from pyspark.sql import functions as F
    from riverbed.functions.hashing import java_string_hash, key_partition
    keys = ["", "a", "hello", "mara.quill", "é", "\U0001F600 emoji", "Ünïcödé key", "x" * 300, None]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = df.select("k", java_string_hash(F.col("k")).alias("h"), key_partition(F.col("k"), 7).alias("p")).collect()
    for row in got:
        if row.k is None:
            assert row.p == 0
        else:
            assert row.h == brute.java_hash(row.k)
            assert row.p == brute.partition(row.k, 7)


def test_purchase_rekey_partition(spark, odd_dir):
    got = {r.rec_offset: tuple(r)[1:] for r in shop.purchase_rekey_partition(spark, odd_dir).collect()}
    want = {}
    for off, value in _rows(odd_dir, "purchase_log", "rec_offset, rec_value"):
        obj = brute.load_object(value)
        if obj is not None and isinstance(obj.get("itemName"), str):
            want[off] = (obj["itemName"], brute.partition(obj["itemName"]), value)
    assert got == want


def test_feed_lines_publish_keyed(spark, odd_dir):
    got = feeds.feed_lines_publish_keyed(spark, odd_dir).collect()
    users = {r.line_id: r for r in feeds.feed_users_parse(spark, odd_dir).collect()}
    items = {r.line_id: r for r in feeds.feed_items_parse(spark, odd_dir).collect()}
    orders = {r.line_id: r for r in feeds.feed_orders_parse(spark, odd_dir).collect()}
    assert len(got) == len(users) + len(items) + len(orders)
    for r in got:
        assert r.partition == brute.partition(r.rec_key)
        value = json.loads(r.value)
        if r.topic == "users":
            u = users[r.line_id]
            assert value == {"name": u.user_name, "address": u.address, "gender": u.gender, "age": u.age}
        elif r.topic == "items":
            i = items[r.line_id]
            assert value["itemName"] == i.item_name and value["type"] == i.kind
            assert round(value["price"], 2) == float(i.price)
        else:
            o = orders[r.line_id]
            millis = int(o.transaction_time.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
            assert value == {"userName": o.user_name, "itemName": o.item_name,
                             "transactionDate": millis, "quantity": o.quantity}
        assert r.rec_key == value.get("name", value.get("itemName") if r.topic == "items" else value.get("userName"))


def test_shopper_profile_patch(spark, odd_dir):
    profiles = {}
    records = _rows(odd_dir, "shopper_log", "rec_offset, rec_key, rec_value")
    for _off, key, value in sorted(records):
        if key is None:
            continue
        if value is None or value == "":
            profiles.pop(key, None)
            continue
        obj = brute.load_object(value)
        if obj is None:
            continue
        profiles.setdefault(key, {}).update(obj)

    def age(v):
        text = brute.value_text(v)
        return int(text) if text is not None and re.fullmatch(r"[+-]?[0-9]+", text) else None

    want = {k: (brute.value_text(p.get("address")), brute.value_text(p.get("gender")), age(p.get("age")),
                {f: brute.value_text(v) for f, v in p.items() if f not in ("name", "address", "gender", "age")})
            for k, p in profiles.items()}
    got = {r.user_name: (r.address, r.gender, r.age, dict(r.extra)) for r in shop.shopper_profile_patch(spark, odd_dir).collect()}
    assert got == want


def test_metric_decode_quarantine(spark, odd_dir):
    got = {r.rec_offset: r for r in metrics.metric_decode_quarantine(spark, odd_dir).collect()}
    bad = {r.rec_offset for r in metrics.metric_quarantine(spark, odd_dir).collect()}
    rows = _rows(odd_dir, "metric_points", "rec_offset, rec_value")
    for off, value in rows:
        obj = brute.decode_metric(value)
        if obj is None:
            assert off in bad and off not in got
            continue
        r = got[off]
        assert r.name == obj["name"]
        assert r.ts_ns == obj.get("timestamp")
        if r.ts_ns is not None:
            assert r.event_time == dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r.ts_ns // 1_000_000)
        assert dict(r.fields) == {k: brute.value_text(v) for k, v in (obj.get("fields") or {}).items()}
        assert dict(r.tags) == {k: brute.value_text(v) for k, v in (obj.get("tags") or {}).items()}
    assert len(got) + len(bad) == len(rows)


def _metric_view(obj):
    return _strip({k: obj.get(k) for k in ("name", "timestamp", "fields", "tags")}, False)


def test_metrics_to_name_indexes(spark, odd_dir):
    got = {r.rec_offset: r for r in metrics.metrics_to_name_indexes(spark, odd_dir).collect()}
    want = {off: brute.decode_metric(v) for off, v in _rows(odd_dir, "metric_points", "rec_offset, rec_value")}
    want = {k: v for k, v in want.items() if v is not None}
    assert set(got) == set(want)
    for off, obj in want.items():
        assert got[off].index_name == "flink_" + obj["name"]
        assert json.loads(got[off].doc) == _metric_view(obj)


def test_metrics_replay_from_time(spark, odd_dir):
    start = dt.datetime(2026, 3, 16)
    rows = _rows(odd_dir, "metric_points", "shard, rec_offset, rec_value, rec_time")
    first = {}
    for shard, off, _v, t in rows:
        if t.replace(tzinfo=None) >= start:
            first[shard] = min(first.get(shard, off), off)
    want = {}
    for shard, off, value, t in rows:
        obj = brute.decode_metric(value)
        if shard in first and off >= first[shard] and obj is not None:
            want[off] = (shard, t.replace(tzinfo=None), _metric_view(obj))
    got = {r.rec_offset: (r.shard, r.rec_time, json.loads(r.value))
           for r in metrics.metrics_replay_from_time(spark, odd_dir, start).collect()}
    assert got == want


def test_metrics_to_wide_cells(spark, odd_dir):
    want = set()
    for off, value in _rows(odd_dir, "metric_points", "rec_offset, rec_value"):
        if value is None or value.strip() == "":
            continue
        obj = brute.decode_metric(value)
        if obj is None:
            continue
        for k, v in (obj.get("fields") or {}).items():
            if v is not None:
                want.add((str(off), "cf", k, brute.value_text(v)))
    got = {(r.row_key, r.family, r.qualifier, r.value) for r in metrics.metrics_to_wide_cells(spark, odd_dir).collect()}
    assert got == want


def _strip(value, non_empty):
    if isinstance(value, dict):
        out = {}
        for k, v in value.items():
            v = _strip(v, non_empty)
            if v is None or (non_empty and (v == "" or v == {})):
                continue
            out[k] = v
        return out
    return value


def test_metric_json_encode_modes(spark, odd_dir):
    rows = {off: brute.decode_metric(v) for off, v in _rows(odd_dir, "metric_points", "rec_offset, rec_value")}
    rows = {k: v for k, v in rows.items() if v is not None}
    for mode in ("all", "non_null", "non_empty"):
        got = {r.rec_offset: json.loads(r.json) for r in metrics.metric_json_encode(spark, odd_dir, mode).collect()}
        assert set(got) == set(rows)
        for off, obj in rows.items():
            view = {k: obj.get(k) for k in ("name", "timestamp", "fields", "tags")}
            if mode != "all":
                view = _strip(view, mode == "non_empty")
            assert got[off] == view, (mode, off)


def test_message_payload_maps(spark, odd_dir):
    want = {}
    for msg_id, channel, payload in _rows(odd_dir, "channel_messages", "msg_id, channel, payload"):
        obj = brute.load_object(payload)
        if obj is not None:
            want[msg_id] = (channel, {k: brute.value_text(v) for k, v in obj.items()})
    got = {r.msg_id: (r.channel, dict(r.fields)) for r in messages.message_payload_maps(spark, odd_dir).collect()}
    assert got == want


def test_every_non_blank_feed_line_lands_once(spark, odd_dir):
    parsed = []
    for job in (feeds.feed_users_parse, feeds.feed_items_parse, feeds.feed_orders_parse, feeds.feed_lines_rejects):
        parsed += [r.line_id for r in job(spark, odd_dir).select("line_id").collect()]
    lines = _rows(odd_dir, "feed_lines", "line_id, line")
    non_blank = [i for i, line in lines if line is not None and re.search(r"[^ \t\n\r\f\v]", line)]
    assert sorted(parsed) == sorted(non_blank)


def test_short_and_long_words_account_for_every_token(spark, odd_dir):
    from pyspark.sql import functions as F
    from riverbed.plans import words
    short = words.short_word_window_count(spark, odd_dir).agg(F.sum("count")).first()[0]
    long_ = words.long_word_side_output(spark, odd_dir).count()
    assert short + long_ == words.verse_tokens(spark, odd_dir).count()
    totals = words.word_totals(spark, odd_dir)
    assert totals.agg(F.sum("count")).first()[0] == short + long_


def test_member_pairs_regroup_into_daily_lists(spark, odd_dir):
    from riverbed.plans import logins
    lists = {r.date: r.dist_mem for r in logins.daily_login_members(spark, odd_dir).collect()}
    grouped = {}
    for r in logins.daily_login_member_pairs(spark, odd_dir).collect():
        grouped.setdefault(r.date, []).append(r.member_id)
    assert lists == {d: ",".join(str(m) for m in sorted(ms)) for d, ms in grouped.items()}


def test_search_ignores_query_case(spark, odd_dir):
    from riverbed.plans import staff
    lower = {r.doc_id: r.score for r in staff.staff_search_scores(spark, odd_dir, "software").collect()}
    upper = {r.doc_id: r.score for r in staff.staff_search_scores(spark, odd_dir, "SoftWARE").collect()}
    assert lower and lower == upper


def test_rekey_partition_laws_for_other_counts(spark, odd_dir):
    rows = shop.purchase_rekey_partition(spark, odd_dir, num_partitions=7).collect()
    by_name = {}
    for r in rows:
        assert 0 <= r.partition < 7
        assert by_name.setdefault(r.item_name, r.partition) == r.partition
        assert r.partition == brute.partition(r.item_name, 7)
