"""Jobs over the input tables: each takes ``(spark, folder)`` and returns a
DataFrame.  ``JOBS`` names them for the command-line runner."""

from rivulet.plans import archive, clicks, devices, readings, rejects, sales, staff, telemetry, topics, words

JOBS = {
    f.__name__: f
    for f in [
        clicks.click_line_validation, clicks.click_line_quarantine, clicks.ad_click_province_windows,
        clicks.ad_click_side_outputs, clicks.province_sliding_window_clicks,
        clicks.province_hourly_sliding_clicks, clicks.province_click_sessions, clicks.late_click_flags,
        clicks.province_click_totals_to_minute_files, clicks.province_daily_top_ads,
        readings.reading_jump_alerts, readings.reading_window_jump_alerts, readings.reading_window_sequences,
        readings.late_reading_flags, readings.reading_running_max, readings.reading_running_max_by,
        readings.reading_count_window_sums, readings.reading_sliding_count_window_sums,
        readings.reading_running_excess,
        staff.department_running_mean_salary, staff.department_recent_names, staff.department_name_salary_maps,
        staff.department_name_totals, staff.department_distinct_names,
        sales.sales_threshold_rewards, sales.sales_labelled_outputs,
        telemetry.telemetry_record_validation, telemetry.telemetry_quarantine, telemetry.port_stats_jdbc_load,
        telemetry.port_stats_bulk_load, telemetry.account_flows_jdbc_load, telemetry.session_status_flatten,
        telemetry.port_traffic_window_totals, telemetry.account_flow_window_totals,
        telemetry.account_flow_rate_jumps, telemetry.device_message_rate_windows, telemetry.app_log_daily_view,
        telemetry.log_level_daily_counts, telemetry.late_telemetry_records, telemetry.telemetry_distinct_messages,
        archive.site_ingest_delays, archive.port_monthly_p95_rates, archive.port_stats_monthly_layout,
        rejects.feed_reject_ledger,
        topics.topic_record_decode, topics.topic_json_decode, topics.topic_relay,
        topics.topic_word_counts_to_day_files, topics.word_counts_to_hash,
        devices.cell_put_load, devices.device_cell_lookup,
        words.text_line_ingest, words.word_running_counts, words.word_final_counts, words.guarded_word_counts,
        words.word_counts_with_expiry, words.keyword_rule_matches,
    ]
}
