"""Text reader, topic writer and named predicates."""

import datetime as dt
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from riverbed.functions.text import not_blank
from riverbed.operators import filters
from riverbed.sinks.topics import keyed_records, write_topic_folder
from riverbed.sources.text import read_text_lines
from tests import brute


def test_read_text_lines_plain_and_gzip(spark, scratch):
    with open(os.path.join(scratch, "a.txt"), "w") as f:
        f.write("first line\n\tsecond, line\n")
    with gzip.open(os.path.join(scratch, "b.txt.gz"), "wt") as f:
        f.write("third\n")
    got = sorted((r.line, os.path.basename(r.file_name)) for r in read_text_lines(spark, scratch).collect())
    assert got == [("\tsecond, line", "a.txt"), ("first line", "a.txt"), ("third", "b.txt.gz")]


def test_keyed_topic_records_and_refusal(spark, scratch):
    df = spark.createDataFrame([("Ann", "BJ", None), ("Bob", None, 3)], "name string, address string, age int")
    recs = keyed_records(df, F.col("name"), ["name", "address", "age"])
    rows = {r.rec_key: r for r in recs.collect()}
    assert json.loads(rows["Ann"].rec_value) == {"name": "Ann", "address": "BJ"}
    assert rows["Bob"].partition == brute.partition("Bob")
    out = os.path.join(scratch, "topic")
    write_topic_folder(recs, out)
    assert spark.read.parquet(out).count() == 2
    with pytest.raises(ValueError):
        write_topic_folder(recs, out, source_path=out + "/")


def test_named_predicates(spark):
    df = spark.createDataFrame([
        ("a", "a", 20, " x", {"k": "v"}, dt.datetime(2026, 3, 1, 0, 0), "login", 5),
        (None, None, 41, "\t", {}, dt.datetime(2026, 4, 1, 0, 0), "login", -1),
        ("a", "A", None, None, None, dt.datetime(2026, 3, 5, 0, 0), "Login", None),
    ], "a string, b string, age int, s string, m map<string,string>, t timestamp, kind string, id int")
    got = df.select(
        filters.null_safe_equal(F.col("a"), F.col("b")).alias("eq"),
        filters.within(F.col("age"), 20, 40).alias("in_range"),
        not_blank(F.col("s")).alias("not_blank"),
        filters.non_empty_map(F.col("m")).alias("has_cells"),
        filters.event_in_range("t", "kind", "login", "2026-03-01", "2026-04-01", "id").alias("login")).collect()
    assert [tuple(r) for r in got] == [(True, True, True, True, True), (True, False, False, False, False),
                                       (False, False, False, False, False)]
