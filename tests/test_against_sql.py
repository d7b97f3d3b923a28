"""Each exact job equals its expected-result SQL, on the regular and the odd tables."""

import pytest

from tests.sqlcheck import compare
from tidewater.plans import ads, clicks, connectors, logins, marketing, orders
from tidewater.plans import sensor_patterns as pat
from tidewater.plans import sensor_windows as win
from tidewater.plans import sensors, words
from tidewater.streaming import silence

CASES = {
    "page_view_count": (clicks.page_view_count, clicks.PAGE_VIEW_COUNT_SQL),
    "unique_visitor_count": (clicks.unique_visitor_count, clicks.UNIQUE_VISITOR_COUNT_SQL),
    "hourly_page_views_uv": (clicks.hourly_page_views_uv, clicks.HOURLY_PAGE_VIEWS_UV_SQL),
    "hourly_top_items": (clicks.hourly_top_items, clicks.HOURLY_TOP_ITEMS_SQL),
    "category_behavior_counts": (clicks.category_behavior_counts, clicks.CATEGORY_BEHAVIOR_COUNTS_SQL),
    "user_sessions": (clicks.user_sessions, clicks.USER_SESSIONS_SQL),
    "running_page_views": (clicks.running_page_views, clicks.RUNNING_PAGE_VIEWS_SQL),
    "running_unique_visitors": (clicks.running_unique_visitors, clicks.RUNNING_UNIQUE_VISITORS_SQL),
    "channel_behavior_counts": (marketing.channel_behavior_counts, marketing.CHANNEL_BEHAVIOR_COUNTS_SQL),
    "behavior_counts": (marketing.behavior_counts, marketing.BEHAVIOR_COUNTS_SQL),
    "channel_behavior_hourly": (marketing.channel_behavior_hourly, marketing.CHANNEL_BEHAVIOR_HOURLY_SQL),
    "running_channel_behavior_counts": (marketing.running_channel_behavior_counts,
                                        marketing.RUNNING_CHANNEL_BEHAVIOR_COUNTS_SQL),
    "ad_click_counts": (ads.ad_click_counts, ads.AD_CLICK_COUNTS_SQL),
    "running_ad_click_counts": (ads.running_ad_click_counts, ads.RUNNING_AD_CLICK_COUNTS_SQL),
    "running_behavior_counts": (marketing.running_behavior_counts,
                                marketing.RUNNING_BEHAVIOR_COUNTS_SQL),
    "ad_click_flood_users": (ads.ad_click_flood_users, ads.AD_CLICK_FLOOD_USERS_SQL),
    "order_receipt_reconciliation": (orders.order_receipt_reconciliation,
                                     orders.ORDER_RECEIPT_RECONCILIATION_SQL),
    "unmatched_payments_receipts": (orders.unmatched_payments_receipts,
                                    orders.UNMATCHED_PAYMENTS_RECEIPTS_SQL),
    "unpaid_order_timeout": (orders.unpaid_order_timeout, orders.UNPAID_ORDER_TIMEOUT_SQL),
    "login_failure_bursts": (logins.login_failure_bursts, logins.LOGIN_FAILURE_BURSTS_SQL),
    "deduplicated_click_log": (clicks.deduplicated_click_log, clicks.DEDUPLICATED_CLICK_LOG_SQL),
    "channel_install_conversion": (marketing.channel_install_conversion, marketing.CHANNEL_INSTALL_CONVERSION_SQL),
    "flood_free_ad_click_counts": (ads.flood_free_ad_click_counts, ads.FLOOD_FREE_AD_CLICK_COUNTS_SQL),
    "order_settlement_status": (orders.order_settlement_status, orders.ORDER_SETTLEMENT_STATUS_SQL),
    "visitor_retention": (clicks.visitor_retention, clicks.VISITOR_RETENTION_SQL),
    "installed_users_by_day": (marketing.installed_users_by_day, marketing.INSTALLED_USERS_BY_DAY_SQL),
    "purchase_ad_attribution": (ads.purchase_ad_attribution, ads.PURCHASE_AD_ATTRIBUTION_SQL),
    "sensor_minute_levels": (win.sensor_minute_levels, win.SENSOR_MINUTE_LEVELS_SQL),
    "sensor_silence_alert": (silence.sensor_silence_alert, silence.SENSOR_SILENCE_ALERT_SQL),
    "word_tokens": (words.word_tokens, words.WORD_TOKENS_SQL),
    "batch_word_count": (words.batch_word_count, words.BATCH_WORD_COUNT_SQL),
    "running_word_count": (words.running_word_count, words.RUNNING_WORD_COUNT_SQL),
    "arrival_tumbling_words": (words.arrival_tumbling_words, words.ARRIVAL_TUMBLING_WORDS_SQL),
    "arrival_sliding_words": (words.arrival_sliding_words, words.ARRIVAL_SLIDING_WORDS_SQL),
    "arrival_session_words": (words.arrival_session_words, words.ARRIVAL_SESSION_WORDS_SQL),
    "reading_projection": (sensors.reading_projection, sensors.READING_PROJECTION_SQL),
    "reading_filter": (sensors.reading_filter, sensors.READING_FILTER_SQL),
    "partition_by_sensor": (sensors.partition_by_sensor, sensors.PARTITION_BY_SENSOR_SQL),
    "rebalance_readings": (sensors.rebalance_readings, sensors.REBALANCE_READINGS_SQL),
    "reading_json_roundtrip": (sensors.reading_json_roundtrip, sensors.READING_JSON_ROUNDTRIP_SQL),
    "sensor_json_publish": (connectors.sensor_json_publish, sensors.SENSOR_JSON_PUBLISH_SQL),
    "sensor_search_export": (connectors.sensor_search_export, sensors.SENSOR_SEARCH_EXPORT_SQL),
    "sensor_latest_upsert": (connectors.sensor_latest_upsert, sensors.SENSOR_LATEST_UPSERT_SQL),
    "union_sensor_sources": (sensors.union_sensor_sources, sensors.UNION_SENSOR_SOURCES_SQL),
    "connect_mixed_streams": (sensors.connect_mixed_streams, sensors.CONNECT_MIXED_STREAMS_SQL),
    "line_suffix_map": (sensors.line_suffix_map, sensors.LINE_SUFFIX_MAP_SQL),
    "sensor_threshold_split": (sensors.sensor_threshold_split, sensors.SENSOR_THRESHOLD_SPLIT_SQL),
    "running_sum": (sensors.running_sum, sensors.RUNNING_SUM_SQL),
    "running_avg": (sensors.running_avg, sensors.RUNNING_AVG_SQL),
    "running_reduce": (sensors.running_reduce, sensors.RUNNING_REDUCE_SQL),
    "running_max_by": (sensors.running_max_by, sensors.RUNNING_MAX_BY_SQL),
    "running_total": (sensors.running_total, sensors.RUNNING_TOTAL_SQL),
    "running_top_k": (sensors.running_top_k, sensors.RUNNING_TOP_K_SQL),
    "top_k_levels": (sensors.top_k_levels, sensors.TOP_K_LEVELS_SQL),
    "count_window_tumbling": (sensors.count_window_tumbling, sensors.COUNT_WINDOW_TUMBLING_SQL),
    "count_window_sliding": (sensors.count_window_sliding, sensors.COUNT_WINDOW_SLIDING_SQL),
    "sensor_jump_alert": (sensors.sensor_jump_alert, sensors.SENSOR_JUMP_ALERT_SQL),
    "delayed_notice": (sensors.delayed_notice, sensors.DELAYED_NOTICE_SQL),
    "event_deadline": (sensors.event_deadline, sensors.EVENT_DEADLINE_SQL),
    "key_heartbeat": (sensors.key_heartbeat, sensors.KEY_HEARTBEAT_SQL),
    "window_aggregate": (win.window_aggregate, win.WINDOW_AGGREGATE_SQL),
    "window_reduce": (win.window_reduce, win.WINDOW_REDUCE_SQL),
    "window_elements": (win.window_elements, win.WINDOW_ELEMENTS_SQL),
    "window_all": (win.window_all, win.WINDOW_ALL_SQL),
    "dynamic_gap_session": (win.dynamic_gap_session, win.DYNAMIC_GAP_SESSION_SQL),
    "event_tumbling_ordered": (win.event_tumbling_ordered, win.EVENT_TUMBLING_ORDERED_SQL),
    "event_tumbling": (win.event_tumbling, win.EVENT_TUMBLING_SQL),
    "event_sliding": (win.event_sliding, win.EVENT_SLIDING_SQL),
    "event_session": (win.event_session, win.EVENT_SESSION_SQL),
    "watermark_audit": (win.watermark_audit, win.WATERMARK_AUDIT_SQL),
    "allowed_lateness": (win.allowed_lateness, win.ALLOWED_LATENESS_SQL),
    "late_rows": (win.late_rows, win.LATE_ROWS_SQL),
    "sensor_window_counts_with_late": (win.sensor_window_counts_with_late,
                                       win.SENSOR_WINDOW_COUNTS_WITH_LATE_SQL),
    "pattern_single": (pat.pattern_single, pat.PATTERN_SINGLE_SQL),
    "pattern_and_or": (pat.pattern_and_or, pat.PATTERN_AND_OR_SQL),
    "pattern_times": (pat.pattern_times, pat.PATTERN_TIMES_SQL),
    "pattern_times_range": (pat.pattern_times_range, pat.PATTERN_TIMES_RANGE_SQL),
    "pattern_times_or_more": (pat.pattern_times_or_more, pat.PATTERN_TIMES_OR_MORE_SQL),
    "pattern_one_or_more": (pat.pattern_one_or_more, pat.PATTERN_ONE_OR_MORE_SQL),
    "pattern_until": (pat.pattern_until, pat.PATTERN_UNTIL_SQL),
    "pattern_next": (pat.pattern_next, pat.PATTERN_NEXT_SQL),
    "pattern_greedy": (pat.pattern_greedy, pat.PATTERN_GREEDY_SQL),
    "pattern_optional": (pat.pattern_optional, pat.PATTERN_OPTIONAL_SQL),
    "pattern_consecutive": (pat.pattern_consecutive, pat.PATTERN_CONSECUTIVE_SQL),
    "pattern_followed_by": (pat.pattern_followed_by, pat.PATTERN_FOLLOWED_BY_SQL),
    "pattern_select": (pat.pattern_select, pat.PATTERN_SELECT_SQL),
    "pattern_followed_by_any": (pat.pattern_followed_by_any, pat.PATTERN_FOLLOWED_BY_ANY_SQL),
    "pattern_combinations": (pat.pattern_combinations, pat.PATTERN_COMBINATIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, dataset):
    import os
    job, sql = CASES[name]
    tables_dir = os.path.join(data_root, dataset)
    problem = compare(job(spark, tables_dir), tables_dir, sql)
    assert problem is None, problem


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_with_default_buckets(spark, data_root, name):
    """The same at sf0.01 with production bucket sizes (one bucket per scan)."""
    import os
    job, sql = CASES[name]
    tables_dir = os.path.join(data_root, "sf0.01")
    small = spark.conf.get("tidewater.scan.rowsPerBucket")
    spark.conf.unset("tidewater.scan.rowsPerBucket")
    try:
        problem = compare(job(spark, tables_dir), tables_dir, sql)
    finally:
        spark.conf.set("tidewater.scan.rowsPerBucket", small)
    assert problem is None, problem
