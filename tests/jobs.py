"""Job name to job function, for tests that run every job against its SQL statement."""

from eventlens.plans import actions, attributes, events, readings, reports, text
from eventlens.streaming import jobs as streaming

JOBS = {
    "freezing_episodes": reports.freezing_episodes,
    "outlier_readings_per_window": reports.outlier_readings_per_window,
    "temperature_quantiles_per_hour": reports.temperature_quantiles_per_hour,
    "time_weighted_avg_per_hour": reports.time_weighted_avg_per_hour,
    "duplicate_delivery_report": reports.duplicate_delivery_report,
    "window_count_reconciliation": reports.window_count_reconciliation,
    "user_session_report": reports.user_session_report,
    "concurrent_sessions_per_minute": reports.concurrent_sessions_per_minute,
    "recent_avg_per_reading": reports.recent_avg_per_reading,
    "fast_clock_report": reports.fast_clock_report,
    "readings_ingest": readings.readings_ingest,
    "readings_incremental_merge": readings.readings_incremental_merge,
    "sensor_id_projection": readings.sensor_id_projection,
    "single_sensor_filter": readings.single_sensor_filter,
    "readings_union": readings.readings_union,
    "freezing_alarm": readings.freezing_alarm,
    "alarm_counts_per_window": readings.alarm_counts_per_window,
    "tumbling_avg_temp": readings.tumbling_avg_temp,
    "tumbling_avg_arrival_time": readings.tumbling_avg_arrival_time,
    "tumbling_min_max_temp": readings.tumbling_min_max_temp,
    "sliding_min_temp": readings.sliding_min_temp,
    "sensor_window_profile": readings.sensor_window_profile,
    "sensor_running_min": readings.sensor_running_min,
    "sensor_running_reduce": readings.sensor_running_reduce,
    "late_readings_audit": readings.late_readings_audit,
    "readings_late_corrected_avg": readings.readings_late_corrected_avg,
    "early_counts_clock": readings.early_counts_clock,
    "timed_gate": readings.timed_gate,
    "gated_window_avg": readings.gated_window_avg,
    "parse_event_lines": events.parse_event_lines,
    "event_lines_reject_summary": events.event_lines_reject_summary,
    "bounded_watermark_per_row": events.bounded_watermark_per_row,
    "ascending_watermark_per_row": events.ascending_watermark_per_row,
    "union_watermark": events.union_watermark_per_row,
    "event_time_window_count": events.event_time_window_count,
    "custom_watermark_window_count": events.custom_watermark_window_count,
    "late_row_split": events.late_row_split,
    "late_window_split": events.late_window_split,
    "lateness_report_per_key": events.lateness_report_per_key,
    "allowed_lateness_counts": events.allowed_lateness_counts,
    "window_count_upsert": events.window_count_upsert,
    "early_counts_event_time": events.early_counts_event_time,
    "event_followups": events.event_followups,
    "arrival_followups": events.arrival_followups,
    "tokenize_lines": text.tokenize_lines,
    "word_count_totals": text.word_count_totals,
    "word_count_per_source": text.word_count_per_source,
    "batch_word_running_count": text.batch_word_running_count,
    "trending_words_per_hour": text.trending_words_per_hour,
    "click_expand": actions.click_expand,
    "click_browse_interval_join": actions.click_browse_interval_join,
    "click_browse_pairs_per_user": actions.click_browse_pairs_per_user,
    "action_window_join": actions.action_window_join,
    "attribute_co_map": attributes.attribute_co_map,
    "sensor_gap_report": readings.sensor_gap_report,
    "gate_open_intervals": readings.gate_open_intervals,
    "gated_reading_share_per_hour": readings.gated_reading_share_per_hour,
    "late_event_lag_histogram": events.late_event_lag_histogram,
    "socket_windowed_word_count": streaming.socket_windowed_word_count,
    "streaming_readings_ingest": streaming.streaming_readings_ingest,
    "streaming_freezing_alarm": streaming.streaming_freezing_alarm,
    "streaming_parse_event_lines": streaming.streaming_parse_event_lines,
    "streaming_word_count_totals": streaming.streaming_word_count_totals,
    "streaming_tumbling_avg": streaming.streaming_tumbling_avg,
    "streaming_temp_trend": streaming.streaming_temp_trend,
    "streaming_sensor_min_state": streaming.streaming_sensor_min_state,
    "streaming_interval_join": streaming.streaming_interval_join,
    "streaming_window_join": streaming.streaming_window_join,
}
