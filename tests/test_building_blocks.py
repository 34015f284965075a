"""Generic building blocks: typed JSON decoding, row patches, index merges, stream-static joins."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from riverbed.functions.json import decode_typed
from riverbed.operators.patch import patch_rows
from riverbed.plans import shop, staff
from tests.support import spark_rows

SCHEMA = "name string, age int"


def test_decode_typed_modes(spark):
    df = spark.createDataFrame([(1, '{"name": "a", "age": 3, "x": 1}'), (2, "not json"), (3, ""), (4, None)],
                               "id int, v string")
    got = {r.id: (r.name, r.age, r._corrupt) for r in decode_typed(df, "v", SCHEMA).collect()}
    assert got == {1: ("a", 3, None), 2: (None, None, "not json"), 3: (None, None, None), 4: (None, None, None)}
    assert decode_typed(df, "v", SCHEMA, "null").where(F.col("name").isNotNull()).count() == 1
    with pytest.raises(Exception):
        decode_typed(df, "v", SCHEMA, "fail").collect()
    assert decode_typed(df.where("id <> 2"), "v", SCHEMA, "fail").count() == 3


def test_patch_rows(spark):
    base = spark.createDataFrame([("k1", {"a": "1", "b": "2"}), ("k2", {"a": "x"})], "k string, fields map<string,string>")
    patches = spark.createDataFrame([("k1", {"b": None, "c": "3"}), ("k3", {"a": "n"})],
                                    "k string, fields map<string,string>")
    got = {r.k: dict(r.fields) for r in patch_rows(base, patches, "k").collect()}
    assert got == {"k1": {"a": "1", "b": None, "c": "3"}, "k2": {"a": "x"}, "k3": {"a": "n"}}


def test_apply_requests_continues_versions(spark, small_dir):
    reqs = spark.read.parquet(os.path.join(small_dir, "staff_docs.parquet"))
    cut = reqs.agg(F.expr("percentile_approx(req_id, 0.5)")).first()[0]
    first, second = reqs.where(F.col("req_id") <= cut), reqs.where(F.col("req_id") > cut)
    merged = staff.apply_requests(staff.index_state(first), second)
    assert spark_rows(merged) == spark_rows(staff.index_state(reqs))


def test_stream_static_enrichment(spark, small_dir, scratch):
    users = shop.shoppers(spark.read.parquet(os.path.join(small_dir, "shopper_log.parquet")))
    items = shop.goods(spark.read.parquet(os.path.join(small_dir, "goods_log.parquet")))
    from riverbed.streaming.sources import keyed_topic_stream
    src = os.path.join(small_dir, "purchase_log.parquet")
    stream = keyed_topic_stream(spark, src)
    name = "enriched_" + os.path.basename(scratch).replace("-", "_")
    q = (shop.enrich_purchases(shop.orders(stream), users, items).writeStream.format("memory").queryName(name)
         .option("checkpointLocation", os.path.join(scratch, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    assert spark_rows(spark.table(name)) == spark_rows(shop.purchase_enrichment(spark, small_dir))
