"""Every job with reference SQL agrees with it on DuckDB over the same
tables: the smallest data set and the copy with nulls, repeated rows and
repeated keys."""

import os

import pytest

from datasets import data_dir
from oracle import diff, duckdb_over
from rivulet.plans import archive, clicks, devices, readings, rejects, sales, staff, telemetry, topics, words

CASES = [
    (clicks.click_line_validation, clicks.CLICK_LINE_VALIDATION_SQL),
    (clicks.ad_click_province_windows, clicks.AD_CLICK_PROVINCE_WINDOWS_SQL),
    (clicks.province_sliding_window_clicks, clicks.PROVINCE_SLIDING_WINDOW_CLICKS_SQL),
    (clicks.province_hourly_sliding_clicks, clicks.PROVINCE_HOURLY_SLIDING_CLICKS_SQL),
    (clicks.province_click_sessions, clicks.PROVINCE_CLICK_SESSIONS_SQL),
    (clicks.late_click_flags, clicks.LATE_CLICK_FLAGS_SQL),
    (clicks.ad_click_side_outputs, clicks.AD_CLICK_SIDE_OUTPUTS_SQL),
    (clicks.province_click_totals_to_minute_files, clicks.PROVINCE_CLICK_TOTALS_SQL),
    (readings.reading_jump_alerts, readings.READING_JUMP_ALERTS_SQL),
    (readings.reading_window_jump_alerts, readings.READING_WINDOW_JUMP_ALERTS_SQL),
    (readings.reading_window_sequences, readings.READING_WINDOW_SEQUENCES_SQL),
    (readings.late_reading_flags, readings.LATE_READING_FLAGS_SQL),
    (readings.reading_running_max, readings.READING_RUNNING_MAX_SQL),
    (readings.reading_running_max_by, readings.READING_RUNNING_MAX_BY_SQL),
    (readings.reading_count_window_sums, readings.READING_COUNT_WINDOW_SUMS_SQL),
    (readings.reading_sliding_count_window_sums, readings.READING_SLIDING_COUNT_WINDOW_SUMS_SQL),
    (staff.department_running_mean_salary, staff.DEPARTMENT_RUNNING_MEAN_SALARY_SQL),
    (staff.department_name_totals, staff.DEPARTMENT_NAME_TOTALS_SQL),
    (staff.department_recent_names, staff.DEPARTMENT_RECENT_NAMES_SQL),
    (staff.department_distinct_names, staff.DEPARTMENT_DISTINCT_NAMES_SQL),
    (staff.department_name_salary_maps, staff.DEPARTMENT_NAME_SALARY_MAPS_SQL),
    (sales.sales_threshold_rewards, sales.SALES_THRESHOLD_REWARDS_SQL),
    (telemetry.telemetry_record_validation, telemetry.TELEMETRY_RECORD_VALIDATION_SQL),
    (telemetry.port_stats_jdbc_load, telemetry.PORT_STATS_JDBC_LOAD_SQL),
    (telemetry.port_stats_bulk_load, telemetry.PORT_STATS_BULK_LOAD_SQL),
    (telemetry.port_traffic_window_totals, telemetry.PORT_TRAFFIC_WINDOW_TOTALS_SQL),
    (telemetry.account_flows_jdbc_load, telemetry.ACCOUNT_FLOWS_JDBC_LOAD_SQL),
    (telemetry.account_flow_window_totals, telemetry.ACCOUNT_FLOW_WINDOW_TOTALS_SQL),
    (telemetry.account_flow_rate_jumps, telemetry.ACCOUNT_FLOW_RATE_JUMPS_SQL),
    (telemetry.session_status_flatten, telemetry.SESSION_STATUS_FLATTEN_SQL),
    (telemetry.device_message_rate_windows, telemetry.DEVICE_MESSAGE_RATE_WINDOWS_SQL),
    (telemetry.app_log_daily_view, telemetry.APP_LOG_DAILY_VIEW_SQL),
    (telemetry.log_level_daily_counts, telemetry.LOG_LEVEL_DAILY_COUNTS_SQL),
    (telemetry.late_telemetry_records, telemetry.LATE_TELEMETRY_RECORDS_SQL),
    (topics.topic_record_decode, topics.TOPIC_RECORD_DECODE_SQL),
    (topics.topic_relay, topics.TOPIC_RELAY_SQL),
    (topics.topic_word_counts_to_day_files, topics.TOPIC_WORD_COUNTS_TO_DAY_FILES_SQL),
    (topics.word_counts_to_hash, topics.WORD_COUNTS_TO_HASH_SQL),
    (devices.cell_put_load, devices.CELL_PUT_LOAD_SQL),
    (devices.device_cell_lookup, devices.DEVICE_CELL_LOOKUP_SQL),
    (words.text_line_ingest, words.TEXT_LINE_INGEST_SQL),
    (words.word_running_counts, words.WORD_RUNNING_COUNTS_SQL),
    (words.word_final_counts, words.WORD_FINAL_COUNTS_SQL),
    (words.guarded_word_counts, words.GUARDED_WORD_COUNTS_SQL),
    (words.word_counts_with_expiry, words.WORD_COUNTS_WITH_EXPIRY_SQL),
    (words.keyword_rule_matches, words.KEYWORD_RULE_MATCHES_SQL),
    (telemetry.telemetry_quarantine, telemetry.TELEMETRY_QUARANTINE_SQL),
    (clicks.click_line_quarantine, clicks.CLICK_LINE_QUARANTINE_SQL),
    (sales.sales_labelled_outputs, sales.SALES_LABELLED_OUTPUTS_SQL),
    (clicks.province_daily_top_ads, clicks.PROVINCE_DAILY_TOP_ADS_SQL),
    (clicks.ad_reach_growth, clicks.AD_REACH_GROWTH_SQL),
    (readings.reading_running_excess, readings.READING_RUNNING_EXCESS_SQL),
    (telemetry.telemetry_distinct_messages, telemetry.TELEMETRY_DISTINCT_MESSAGES_SQL),
    (archive.site_ingest_delays, archive.SITE_INGEST_DELAYS_SQL),
    (archive.port_monthly_p95_rates, archive.PORT_MONTHLY_P95_RATES_SQL),
    (rejects.feed_reject_ledger, rejects.FEED_REJECT_LEDGER_SQL),
]

DATASETS = ["sf0.001", "odd"]
_CONNECTIONS = {}


def _con(name):
    if name not in _CONNECTIONS:
        _CONNECTIONS[name] = duckdb_over(os.path.join(data_dir(), name))
    return _CONNECTIONS[name]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, dataset, tmp_path):
    base = os.path.join(data_dir(), dataset)
    problems = diff(job(spark, base), _con(dataset), sql, scratch=str(tmp_path / "result"))
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("dataset", DATASETS)
def test_monthly_table_keeps_all_rows_in_time_order(spark, dataset):
    got = [tuple(r) for r in archive.port_stats_monthly_layout(spark, os.path.join(data_dir(), dataset)).collect()]
    months = {}
    for month, position, time, *_ in got:
        assert time.strftime("%Y%m") == month
        months.setdefault(month, []).append((position, time))
    for rows in months.values():
        rows.sort()
        assert [p for p, _ in rows] == list(range(1, len(rows) + 1))
        times = [t for _, t in rows]
        assert times == sorted(times)
    want = _con(dataset).sql(f"SELECT time, nfid, port, recv_byte, send_byte FROM ({archive.ALL_PORT_ROWS_SQL})").fetchall()
    assert sorted(map(repr, want)) == sorted(repr(r[2:]) for r in got)
