"""Property tests: many generated values per Spark job, checked against plain-Python rules."""

import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riverbed.functions.hashing import java_string_hash, key_partition
from riverbed.functions.json import json_value, variant_text_map
from riverbed.sources.delimited import parse_feed_lines
from tests import brute

FEW = settings(max_examples=4, deadline=None)


@FEW
@given(st.lists(st.text(max_size=40), min_size=1, max_size=200))
def test_java_hash_any_text(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    for row in df.select("k", java_string_hash(F.col("k")).alias("h"), key_partition(F.col("k"), 5).alias("p")).collect():
        assert row.h == brute.java_hash(row.k)
        assert row.p == brute.partition(row.k, 5)


def classify(feed, line):
    """Plain-Python statement of the producer-file line rules."""
    if line.strip() == "" or not re.search(r"[^\s]", line):
        return None
    body = re.sub(r"[\s,]+$", "", line)
    fields = [re.sub(r"^\s+|\s+$", "", f) for f in body.split(",")]
    if len(fields) != 4:
        return "field_count"
    ok = fields[0] != ""
    if feed == "users":
        ok = ok and re.fullmatch(r"[+-]?[0-9]+", fields[3]) is not None and -2**31 <= int(fields[3]) < 2**31
    elif feed == "items":
        ok = ok and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", fields[3]) is not None and abs(float(fields[3])) < 1e16
    return "valid" if ok else "bad_value"


piece = st.sampled_from(["Ann", " BJ ", "\t", "", "12", "-3", "3x", "1.50", "  ", "é", "x,y"])


@FEW
@given(st.lists(st.tuples(st.sampled_from(["users", "items"]),
                          st.lists(piece, min_size=0, max_size=6).map(lambda ps: ",".join(ps))),
                min_size=1, max_size=150))
def test_feed_line_rules(spark, lines):
    df = spark.createDataFrame([(i, f, l) for i, (f, l) in enumerate(lines)], "line_id bigint, feed string, line string")
    got = {r.line_id: ("valid" if r.valid else r.reason) for r in parse_feed_lines(df).collect()}
    want = {i: classify(f, l) for i, (f, l) in enumerate(lines)}
    assert got == {i: c for i, c in want.items() if c is not None}


json_scalar = st.one_of(st.none(), st.booleans(), st.integers(-10**12, 10**12), st.text(max_size=8),
                        st.decimals(min_value=-10**6, max_value=10**6, places=3, allow_nan=False).map(float))
any_json = st.recursive(json_scalar, lambda inner: st.one_of(st.lists(inner, max_size=3),
                                                               st.dictionaries(st.text(max_size=4), inner, max_size=3)),
                          max_leaves=6)


@FEW
@given(st.lists(st.dictionaries(st.text(min_size=1, max_size=6), any_json, max_size=5), min_size=1, max_size=60))
def test_value_text_rendering(spark, objects):
    df = spark.createDataFrame([(i, json.dumps(o)) for i, o in enumerate(objects)], "i int, v string")
    parsed = F.try_variant_get(json_value(F.col("v")), "$[0]", "variant")
    got = {r.i: dict(r.m) for r in df.select("i", variant_text_map(parsed).alias("m")).collect()}
    for i, obj in enumerate(objects):
        want = {}
        for k, v in obj.items():
            text = brute.value_text(v)
            if isinstance(v, (dict, list)):
                text = json.loads(text) if text is not None else None
                assert json.loads(got[i][k]) == text
                continue
            want[k] = text
        assert {k: v for k, v in got[i].items() if not isinstance(obj[k], (dict, list))} == want


@FEW
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", "c"]), st.integers(-50, 50),
                          st.integers(0, 1000)), min_size=1, max_size=300),
       st.integers(1, 9))
def test_ordered_operators_any_data(spark, rows, ranges):
    import bisect
    from riverbed.operators.ordered import global_rank, max_before, running_count_by_key
    df = spark.createDataFrame(rows, "k string, o long, v long")
    orders = sorted(o for _, o, _ in rows)
    got = sorted(tuple(r) for r in global_rank(df, "o", "p", num_ranges=ranges).collect())
    assert got == sorted((k, o, v, bisect.bisect_left(orders, o)) for k, o, v in rows)
    got = sorted(tuple(r) for r in running_count_by_key(df, ["k"], "o", "n", num_ranges=ranges).collect())
    assert got == sorted((k, o, v, sum(1 for k2, o2, _ in rows if k2 == k and o2 <= o)) for k, o, v in rows)
    got = sorted((tuple(r) for r in max_before(df, "o", "v", "m", num_ranges=ranges).collect()), key=str)
    want = []
    for k, o, v in rows:
        prior = [v2 for _, o2, v2 in rows if o2 < o]
        want.append((k, o, v, max(prior) if prior else None))
    assert got == sorted(want, key=str)
