"""Reference SQL per job name, for checking the jobs against an independent
SQL engine (DuckDB) over the same tables registered as views by their names.

Jobs whose result SQL cannot state (the user-defined keyed process) have no
entry.
"""

from keyedflow.plans import alerts, delivery, lateness, monitoring, quality, transforms, udfs, windows

ORACLE_SQL = {
    "id_hash_and_suffix": udfs.SCALED_HASH_REFERENCE_SQL,
    "split_id_words": udfs.SPLIT_WORDS_REFERENCE_SQL,
    "daily_alert_counts": alerts.DAILY_ALERT_COUNTS_REFERENCE_SQL,
    "select_filter_proctime": transforms.ONE_SENSOR_PROCTIME_REFERENCE_SQL,
    "prefix_filter_readings": transforms.PREFIX_FILTER_REFERENCE_SQL,
    "map_label_readings": transforms.LABELS_REFERENCE_SQL,
    "map_with_resource": transforms.LABELS_REFERENCE_SQL,
    "windowed_min_with_late_output": lateness.WINDOW_FIRINGS_REFERENCE_SQL,
    "windowed_min_final": lateness.FINAL_WINDOWS_REFERENCE_SQL,
    "late_rows_output": lateness.LATE_ROWS_REFERENCE_SQL,
    "lateness_classes": lateness.LATENESS_3S_REFERENCE_SQL,
    "watermark_ascending_classes": lateness.ASCENDING_WATERMARK_REFERENCE_SQL,
    "watermark_periodic_classes": lateness.PERIODIC_WATERMARK_REFERENCE_SQL,
    "watermark_punctuated_classes": lateness.PUNCTUATED_WATERMARK_REFERENCE_SQL,
    "late_arrival_report": lateness.LATE_ARRIVAL_REPORT_REFERENCE_SQL,
    "upsert_latest_temp_db": delivery.LATEST_TEMP_TABLE_REFERENCE_SQL,
    "kv_hash_latest_temp": delivery.HASH_FIELDS_REFERENCE_SQL,
    "index_reading_documents": delivery.READING_DOCUMENTS_REFERENCE_SQL,
    "jump_alerts_seeded": alerts.SEEDED_JUMPS_REFERENCE_SQL,
    "rising_alerts_sustained": alerts.SUSTAINED_RISES_REFERENCE_SQL,
    "rising_alerts_per_rise": alerts.PER_RISE_TIMERS_REFERENCE_SQL,
    "split_major_minor": transforms.ROUTES_REFERENCE_SQL,
    "split_high_low_tags": transforms.TAG_SELECTIONS_REFERENCE_SQL,
    "connect_warning_healthy": transforms.WARNING_HEALTHY_REFERENCE_SQL,
    "previous_value": alerts.PREVIOUS_VALUE_REFERENCE_SQL,
    "keyed_history": alerts.LAST_FIVE_REFERENCE_SQL,
    "keyed_latest_map": alerts.LATEST_BY_DAY_REFERENCE_SQL,
    "keyed_reduce_state": alerts.PRIOR_REDUCE_REFERENCE_SQL,
    "no_followup_alerts": alerts.NO_FOLLOWUP_REFERENCE_SQL,
    "tumbling_stats_10s": windows.TUMBLING_10S_REFERENCE_SQL,
    "simultaneous_overheating": monitoring.SIMULTANEOUS_OVERHEATING_REFERENCE_SQL,
    "over_last_three_rows": windows.LAST_THREE_ROWS_REFERENCE_SQL,
    "sliding_window_min": windows.SLIDING_15S_BY_5S_REFERENCE_SQL,
    "tumbling_offset_clock": windows.TUMBLING_OFFSET_CLOCK_REFERENCE_SQL,
    "daily_local_midnight_stats": windows.LOCAL_MIDNIGHT_DAYS_REFERENCE_SQL,
    "sliding_offset_clock": windows.SLIDING_OFFSET_CLOCK_REFERENCE_SQL,
    "session_window_stats": windows.SESSIONS_30S_REFERENCE_SQL,
    "count_window_three": windows.COUNT_WINDOWS_REFERENCE_SQL,
    "window_min_by": windows.WINDOW_MIN_BY_REFERENCE_SQL,
    "redelivery_report": quality.REDELIVERY_REFERENCE_SQL,
    "sensor_id_variants": quality.SENSOR_ID_VARIANTS_REFERENCE_SQL,
    "landed_file_audit": monitoring.FILE_AUDIT_REFERENCE_SQL,
    "overheating_episodes": monitoring.OVERHEATING_REFERENCE_SQL,
    "faulty_spike_readings": monitoring.SPIKES_REFERENCE_SQL,
    "sensor_uptime_daily": monitoring.UPTIME_REFERENCE_SQL,
    "reading_history_backfill": monitoring.READING_HISTORY_REFERENCE_SQL,
    "topic_monitoring_run": monitoring.TOPIC_MONITORING_REFERENCE_SQL,
}
