"""Each job against DuckDB SQL that states its result, on the small and the odd tables."""

import pytest

from riverbed.plans import accounts, feeds, logins, lookups, messages, metrics, shop, staff, words
from tests.support import assert_same

CASES = [
    (shop.local_spend_by_gender, shop.LOCAL_SPEND_BY_GENDER_SQL),
    (shop.purchase_enrichment, shop.PURCHASE_ENRICHMENT_SQL),
    (shop.shopper_changelog_snapshot, shop.SHOPPER_SNAPSHOT_SQL),
    (shop.goods_changelog_snapshot, shop.GOODS_SNAPSHOT_SQL),
    (shop.purchase_event_time, shop.RECORD_EVENT_TIMES_SQL),
    (shop.order_arrival_delay, shop.ORDER_ARRIVAL_DELAY_SQL),
    (shop.keyed_partition_assign, shop.KEYED_PARTITIONS_SQL),
    (shop.shopper_profile_patch, shop.MERGED_PROFILES_SQL),
    (shop.purchase_rekey_partition, shop.REKEY_BY_ITEM_SQL),
    (metrics.metric_quarantine, metrics.QUARANTINE_SQL),
    (metrics.metric_decode_quarantine, metrics.DECODED_METRICS_SQL),
    (messages.message_time_quarantine, messages.TIME_QUARANTINE_SQL),
    (metrics.metric_points_per_host_day, metrics.HOST_DAY_COUNTS_SQL),
    (feeds.feed_users_parse, feeds.FEED_USERS_SQL),
    (feeds.feed_items_parse, feeds.FEED_ITEMS_SQL),
    (feeds.feed_orders_parse, feeds.FEED_ORDERS_SQL),
    (feeds.feed_lines_rejects, feeds.FEED_REJECTS_SQL),
    (feeds.feed_lines_publish_keyed, feeds.PUBLISH_KEYED_SQL),
    (logins.login_events_range_scan, logins.LOGIN_RANGE_SQL),
    (logins.daily_login_members, logins.DAILY_MEMBERS_SQL),
    (logins.daily_login_member_pairs, logins.MEMBER_PAIRS_SQL),
    (logins.daily_members_merge, logins.DAILY_MEMBERS_MERGE_SQL),
    (logins.daily_member_count_approx, logins.DAILY_MEMBER_COUNT_SQL),
    (words.verse_tokens, words.VERSE_TOKENS_SQL),
    (words.windowed_word_count, words.WINDOWED_WORD_COUNT_SQL),
    (words.word_count_gzip_export, words.WORD_COUNT_GZIP_SQL),
    (words.word_count_hourly_folders, words.WORD_COUNT_HOURLY_SQL),
    (words.short_word_window_count, words.SHORT_WORD_WINDOW_SQL),
    (words.long_word_side_output, words.LONG_WORD_SIDE_SQL),
    (words.word_totals, words.WORD_TOTALS_SQL),
    (words.top_words_approx, words.TOP_WORDS_SQL),
    (words.file_keywords, words.FILE_KEYWORDS_SQL),
    (metrics.http_path_health, metrics.PATH_HEALTH_SQL),
    (accounts.account_cells_latest, accounts.LATEST_CELLS_SQL),
    (accounts.account_family_maps, accounts.FAMILY_MAPS_SQL),
    (accounts.account_fixed_columns, accounts.FIXED_COLUMNS_SQL),
    (accounts.account_typed_columns, accounts.TYPED_COLUMNS_SQL),
    (accounts.wide_cells_to_messages, accounts.ROW_MESSAGES_SQL),
    (accounts.shopper_names_to_cells, accounts.NAME_CELLS_SQL),
    (staff.staff_index_upsert, staff.INDEX_UPSERT_SQL),
    (staff.staff_doc_get, staff.DOC_GET_SQL),
    (staff.staff_doc_multi_get, staff.DOC_MULTI_GET_SQL),
    (staff.staff_search_scores, staff.SEARCH_SCORES_SQL),
    (staff.staff_search_many, staff.SEARCH_MANY_SQL),
    (staff.staff_search_filtered, staff.SEARCH_FILTERED_SQL),
    (staff.staff_bucket_report, staff.BUCKET_REPORT_SQL),
    (staff.staff_position_terms, staff.POSITION_TERMS_SQL),
    (staff.staff_match_all, staff.MATCH_ALL_SQL),
    (metrics.topic_start_offsets_from_time, metrics.START_OFFSETS_SQL),
    (metrics.metric_window_payload_time, metrics.PAYLOAD_WINDOWS_SQL),
    (metrics.metric_window_record_time, metrics.RECORD_WINDOWS_SQL),
    (metrics.late_metric_points, metrics.LATE_POINTS_SQL),
    (metrics.metric_topic_ingest, metrics.INGEST_SQL),
    (shop.item_daily_revenue, shop.ITEM_DAILY_REVENUE_SQL),
    (logins.member_login_retention, logins.LOGIN_RETENTION_SQL),
    (metrics.metric_daily_rollup, metrics.DAILY_ROLLUP_SQL),
    (metrics.metric_host_silences, metrics.HOST_SILENCES_SQL),
    (shop.shopper_profile_history, shop.PROFILE_HISTORY_SQL),
    (shop.items_bought_together, shop.BOUGHT_TOGETHER_SQL),
    (logins.member_sessions, logins.SESSIONS_SQL),
    (metrics.metric_alert_episodes, metrics.ALERT_EPISODES_SQL),
    (messages.message_field_profile, messages.FIELD_PROFILE_SQL),
    (messages.indexed_message_publish, messages.WATCHED_MESSAGES_SQL),
    (messages.message_time_buckets, messages.TIME_BUCKETS_SQL),
    (messages.message_payload_maps, messages.PAYLOAD_MAPS_SQL),
    (lookups.member_key_enrich_unordered, lookups.ENRICH_UNORDERED_SQL),
    (lookups.member_key_enrich_ordered, lookups.ENRICH_ORDERED_SQL),
    (lookups.async_key_lookup_count, lookups.KEY_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_tables(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def _cells_without_version(spark, data_dir):
    from riverbed.plans import metrics as m
    return m.metrics_to_wide_cells(spark, data_dir).select("row_key", "family", "qualifier", "value")


@pytest.mark.parametrize("which", ["small", "odd"])
def test_metric_cells_statement(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same(_cells_without_version(spark, data_dir), data_dir, metrics.FIELD_CELLS_SQL)
