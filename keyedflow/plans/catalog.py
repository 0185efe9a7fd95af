"""All named jobs by name, for command-line use and tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keyedflow.plans import aggregates, alerts, delivery, ingest, lateness, monitoring, processes, quality, streams, transforms, udfs, windows

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "char_count_batch": aggregates.char_count_batch,
    "char_count_stream": streams.char_count_stream,
    "char_running_counts": streams.char_running_counts,
    "group_count_changelog": aggregates.group_count_changelog,
    "rolling_min_by_sensor": aggregates.rolling_min_by_sensor,
    "rolling_min": aggregates.rolling_min,
    "rolling_reduce": aggregates.rolling_reduce,
    "average_temp_per_sensor": aggregates.average_temp_per_sensor,
    "average_temp_changelog": aggregates.average_temp_changelog,
    "top2_temp_per_sensor": aggregates.top2_temp_per_sensor,
    "top2_changelog": aggregates.top2_changelog,
    "id_hash_and_suffix": udfs.id_hash_and_suffix,
    "split_id_words": udfs.split_id_words,
    "custom_keyed_process": streams.custom_keyed_process,
    "hourly_sensor_summary": aggregates.hourly_sensor_summary,
    "sensor_drift_trend": aggregates.sensor_drift_trend,
    "sensor_status_snapshot": aggregates.sensor_status_snapshot,
    "daily_alert_counts": alerts.daily_alert_counts,
    "parse_reading_lines": ingest.parse_reading_lines,
    "parse_topic_messages": ingest.parse_topic_messages,
    "resumable_topic_ingest": streams.resumable_topic_ingest,
    "union_file_and_topic_readings": ingest.union_file_and_topic_readings,
    "ingest_quality_report": ingest.ingest_quality_report,
    "select_filter_proctime": transforms.select_filter_proctime,
    "sql_filter_file_and_topic_tables": ingest.sql_filter_file_and_topic_tables,
    "prefix_filter_readings": transforms.prefix_filter_readings,
    "map_label_readings": transforms.map_label_readings,
    "map_with_resource": transforms.map_with_resource,
    "windowed_min_with_late_output": lateness.windowed_min_with_late_output,
    "windowed_min_final": lateness.windowed_min_final,
    "late_rows_output": lateness.late_rows_output,
    "lateness_classes": lateness.lateness_classes,
    "watermark_ascending_classes": lateness.watermark_ascending_classes,
    "watermark_periodic_classes": lateness.watermark_periodic_classes,
    "watermark_punctuated_classes": lateness.watermark_punctuated_classes,
    "late_arrival_report": lateness.late_arrival_report,
    "write_readings_tsv": ingest.write_readings_tsv,
    "bucketed_hourly_text": streams.bucketed_hourly_text,
    "append_semicolon_csv": ingest.append_semicolon_csv,
    "relay_topic_lines": ingest.relay_topic_lines,
    "topic_filter_to_topic_csv": ingest.topic_filter_to_topic_csv,
    "upsert_latest_temp_db": delivery.upsert_latest_temp_db,
    "upsert_sensor_counts_db": streams.upsert_sensor_counts_db,
    "kv_hash_latest_temp": delivery.kv_hash_latest_temp,
    "index_reading_documents": delivery.index_reading_documents,
    "upsert_count_documents": streams.upsert_count_documents,
    "jump_alerts": streams.jump_alerts,
    "jump_alerts_seeded": alerts.jump_alerts_seeded,
    "rising_alerts_sustained": alerts.rising_alerts_sustained,
    "rising_alerts_per_rise": alerts.rising_alerts_per_rise,
    "split_major_minor": transforms.split_major_minor,
    "split_high_low_tags": transforms.split_high_low_tags,
    "connect_warning_healthy": transforms.connect_warning_healthy,
    "previous_value": alerts.previous_value,
    "keyed_history": alerts.keyed_history,
    "keyed_latest_map": alerts.keyed_latest_map,
    "keyed_reduce_state": alerts.keyed_reduce_state,
    "no_followup_alerts": alerts.no_followup_alerts,
    "tumbling_stats_10s": windows.tumbling_stats_10s,
    "streaming_tumbling_stats": processes.streaming_tumbling_stats,
    "over_last_three_rows": windows.over_last_three_rows,
    "streaming_over_last_three": processes.streaming_over_last_three,
    "sliding_window_min": windows.sliding_window_min,
    "tumbling_offset_clock": windows.tumbling_offset_clock,
    "daily_local_midnight_stats": windows.daily_local_midnight_stats,
    "sliding_offset_clock": windows.sliding_offset_clock,
    "session_window_stats": windows.session_window_stats,
    "count_window_three": windows.count_window_three,
    "window_min_by": windows.window_min_by,
    "redelivery_report": quality.redelivery_report,
    "sensor_id_variants": quality.sensor_id_variants,
    "landed_file_audit": monitoring.landed_file_audit,
    "overheating_episodes": monitoring.overheating_episodes,
    "faulty_spike_readings": monitoring.faulty_spike_readings,
    "sensor_uptime_daily": monitoring.sensor_uptime_daily,
    "reading_history_backfill": monitoring.reading_history_backfill,
    "topic_monitoring_run": monitoring.topic_monitoring_run,
    "jump_alerts_stream_restart": streams.jump_alerts_stream_restart,
    "keyed_process_digest": processes.keyed_process_digest,
    "streaming_rising_alerts_per_rise": processes.streaming_rising_alerts_per_rise,
    "hourly_summary_corrections": processes.hourly_summary_corrections,
    "record_temperature_alerts": processes.record_temperature_alerts,
    "deliver_readings_once": processes.deliver_readings_once,
    "simultaneous_overheating": monitoring.simultaneous_overheating,
    "recover_rejected_readings": ingest.recover_rejected_readings,
}
