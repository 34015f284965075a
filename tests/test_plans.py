"""Physical plans: Python runs only where column expressions cannot do the work, and filters reach the scans."""

import pytest

from riverbed.catalog import batch_jobs

PYTHON_NODES = ("MapInPandas", "MapInArrow", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")
CALLS_USER_CODE = {"member_key_enrich_ordered", "member_key_enrich_unordered", "async_key_lookup_count"}
# Members of JSON objects that nest to any depth.
WALKS_NESTED_VALUES = {"message_field_profile"}


def physical_plan(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


@pytest.mark.parametrize("name", sorted(batch_jobs()))
def test_python_only_where_it_is_needed(spark, small_dir, name):
    plan = physical_plan(batch_jobs()[name](spark, small_dir))
    uses_python = any(node in plan for node in PYTHON_NODES)
    assert uses_python == (name in CALLS_USER_CODE | WALKS_NESTED_VALUES), name


@pytest.mark.parametrize("name,pushed,absent_column", [
    ("login_events_range_scan", "EqualTo(event_kind,login)", "device"),
    ("daily_login_members", "EqualTo(event_kind,login)", "device"),
    ("staff_doc_get", "EqualTo(doc_id,1)", "sent_at"),
    ("account_fixed_columns", "EqualTo(family,cf)", None),
    ("account_typed_columns", "EqualTo(family,cf)", None),
    ("feed_users_parse", "EqualTo(feed,users)", None),
])
def test_filters_reach_the_scan(spark, small_dir, name, pushed, absent_column):
    plan = physical_plan(batch_jobs()[name](spark, small_dir))
    assert pushed in plan
    if absent_column:
        read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
        assert read_schemas and all(absent_column + ":" not in line for line in read_schemas)


@pytest.mark.parametrize("name", [
    "indexed_message_publish", "message_time_buckets", "message_time_quarantine", "message_payload_maps",
    "purchase_rekey_partition", "shopper_changelog_snapshot", "goods_changelog_snapshot",
    "metric_decode_quarantine", "metric_quarantine", "metrics_to_name_indexes", "metrics_to_wide_cells",
])
def test_json_parsed_once(spark, small_dir, name):
    plan = physical_plan(batch_jobs()[name](spark, small_dir))
    assert plan.count("parseJson") + plan.count("from_json") == 1, name
