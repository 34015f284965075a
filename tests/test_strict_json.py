"""Only one whole JSON object counts as a record, in every job that reads JSON."""

import datetime as dt
import json

from pyspark.sql import functions as F

from riverbed.functions.json import json_text_map, variant_text_map, json_value, without_null_members
from riverbed.plans import messages, metrics, shop
from riverbed.sources.topics import changelog_table

TIME = dt.datetime(2026, 3, 2)
# What follows a complete object, or stands for one, in records made up for these tests.
BROKEN = ['{"name":"x"} junk', '{"name":"x"}}', "{'name':'x'}", '{"name":NaN}', '{"name":"x"}]', '{"name":"x"},{"name":"y"}',
          '{"name":"x"},"#end"]', '[{"name":"x"}]', '"x"', "5", "null", '{"name":"x"', "\t"]
WHOLE = ['{"name":"y","name":"x"}', '\n\t{"name":"x"}', ' {"name":"x"} \n']


def test_changelogs_ignore_broken_values(spark):
    good = [(i, 0, f"k{i}", value, TIME) for i, value in enumerate(WHOLE)]
    broken = [(100 + i, 0, f"k{i % 3}", value, TIME) for i, value in enumerate(BROKEN)]
    log = spark.createDataFrame(good + broken, "rec_offset long, shard int, rec_key string, rec_value string, rec_time timestamp")
    rows = {r.rec_key: (r.last_offset, r.fields) for r in changelog_table(log).collect()}
    assert rows == {f"k{i}": (i, {"name": "x"}) for i in range(3)}
    assert shop.orders(log).count() == 3


def test_metrics_and_messages_refuse_broken_values(spark):
    log = spark.createDataFrame([(i, 0, value, TIME) for i, value in enumerate(WHOLE + BROKEN)],
                                "rec_offset long, shard int, rec_value string, rec_time timestamp")
    assert sorted(r.rec_offset for r in metrics.typed_metrics(log).collect()) == [0, 1, 2]
    assert metrics.quarantined(log).count() == len(BROKEN)
    bus = spark.createDataFrame([(i, "c", value.replace("name", "index")) for i, value in enumerate(WHOLE + BROKEN)],
                                "msg_id long, channel string, payload string")
    members = spark.createDataFrame([("x",)], "member string")
    assert sorted(r.msg_id for r in messages.watched_messages(bus, members, "out").collect()) == [0, 1, 2]
    assert sorted(r.msg_id for r in messages.payload_maps(bus).collect()) == [0, 1, 2]


def test_nulls_go_at_every_level_and_text_stays(spark):
    value = {"a": None, "b": {"c": None, "d": None}, "e": [None, {"f": None, "g": 1}], "h": ':null,"', "i,": ":null",
             "j\\": None, 'k"': None, "l": '\\"', "m": "", "n": {}, "o": None}
    df = spark.createDataFrame([(json.dumps(value, separators=(",", ":")),)], "v string")
    kept = {"b": {}, "e": [None, {"g": 1}], "h": ':null,"', "i,": ":null", "l": '\\"', "m": "", "n": {}}
    got = df.select(without_null_members(F.col("v")), without_null_members(F.col("v"), True)).first()
    assert json.loads(got[0]) == kept
    assert json.loads(got[1]) == {k: v for k, v in kept.items() if k not in ("m", "n")}


def test_long_decimals_in_shortest_form(spark):
    df = spark.createDataFrame([('{"a":0.12345678901234567890,"b":75.25,"c":-0.1,"d":3.0,"e":12345678.123456789012}',)], "v string")
    fields = df.select(variant_text_map(F.try_variant_get(json_value(F.col("v")), "$[0]", "variant"))).first()[0]
    assert fields == {"a": repr(0.12345678901234567890), "b": "75.25", "c": "-0.1", "d": "3.0", "e": repr(12345678.123456789012)}
    assert df.select(json_text_map(F.col("v"))["b"]).first()[0] == "75.25"


def test_the_last_of_repeated_members_counts(spark):
    df = spark.createDataFrame([('{"a":1,"b":2,"a":null,"b":3}',), ('{"a":5,"A":6}',)], "v string")
    fields = json_text_map(F.col("v"))
    assert [tuple(row) for row in df.select(F.size(fields), fields["a"], fields["b"], fields["A"]).collect()] == [
        (2, None, "3", None), (2, "5", None, "6")]


def test_payload_numbers_stay_as_written(spark):
    whole = '{"a":75.00,"b":1e3,"c":{"d":[0.10,-2E+5,"1.50"]},"e":"7.0 \\"8.10\\"","f":10,"g":null,"h":"'+ "x" * 100_000 + '1.0"}'
    broken = ['{"a":01.5}', '{"a":1.2.3}', '{"a":1.}', '{"a":+1.5}', '{"a":1.5x}', '{"a":.5}']
    df = spark.createDataFrame([(i, "c", text) for i, text in enumerate([whole, *broken])], "msg_id long, channel string, payload string")
    [row] = messages.payload_maps(df).collect()
    assert row.fields == {"a": "75.00", "b": "1e3", "c": '{"d":[0.10,-2E+5,"1.50"]}', "e": '7.0 "8.10"', "f": "10", "g": None,
                          "h": "x" * 100_000 + "1.0"}
