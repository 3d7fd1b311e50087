"""Each job equals its reference SQL (DuckDB over the same tables), on the small scale and
on the table copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from tests.support import compare_with_sql, duckdb_views
from thermoflow.plans import lists, readings, streams

CASES = [
    (readings.tumble_event_time, readings.TUMBLE_EVENT_TIME_SQL),
    (readings.tumble_proc_time, readings.TUMBLE_PROC_TIME_SQL),
    (readings.slide_event_time, readings.SLIDE_EVENT_TIME_SQL),
    (readings.slide_proc_time, readings.SLIDE_PROC_TIME_SQL),
    (readings.window_max_reduce, readings.WINDOW_MAX_REDUCE_SQL),
    (readings.window_avg, readings.WINDOW_AVG_SQL),
    (readings.daily_sensor_summary, readings.DAILY_SENSOR_SUMMARY_SQL),
    (readings.window_properties_chain, readings.WINDOW_PROPERTIES_CHAIN_SQL),
    (readings.session_event_time, readings.SESSION_EVENT_TIME_SQL),
    (readings.session_proc_time, readings.SESSION_PROC_TIME_SQL),
    (readings.sensor_pause_report, readings.SENSOR_PAUSE_REPORT_SQL),
    (readings.tumble_count, readings.TUMBLE_COUNT_SQL),
    (readings.slide_count, readings.SLIDE_COUNT_SQL),
    (readings.over_moving_avg, readings.OVER_MOVING_AVG_SQL),
    (readings.over_unbounded_range_event, readings.OVER_UNBOUNDED_RANGE_EVENT_SQL),
    (readings.over_unbounded_range_proc, readings.OVER_UNBOUNDED_RANGE_PROC_SQL),
    (readings.over_unbounded_rows_event, readings.OVER_UNBOUNDED_ROWS_EVENT_SQL),
    (readings.over_unbounded_rows_proc, readings.OVER_UNBOUNDED_ROWS_PROC_SQL),
    (readings.over_bounded_range_event, readings.OVER_BOUNDED_RANGE_EVENT_SQL),
    (readings.over_bounded_range_proc, readings.OVER_BOUNDED_RANGE_PROC_SQL),
    (readings.over_bounded_rows_event, readings.OVER_BOUNDED_ROWS_EVENT_SQL),
    (readings.over_bounded_rows_proc, readings.OVER_BOUNDED_ROWS_PROC_SQL),
    (readings.stream_over_moving_avg, readings.STREAM_OVER_MOVING_AVG_SQL),
    (readings.stream_session_counts, readings.STREAM_SESSION_COUNTS_SQL),
    (readings.watermark_bounded, readings.WATERMARK_BOUNDED_SQL),
    (readings.lateness_classes, readings.LATENESS_CLASSES_SQL),
    (readings.late_side_output, readings.LATE_SIDE_OUTPUT_SQL),
    (readings.changelog_append, readings.CHANGELOG_APPEND_SQL),
    (readings.stream_late_window_avg, readings.STREAM_LATE_WINDOW_AVG_SQL),
    (readings.jump_alert, readings.JUMP_ALERT_SQL),
    (readings.reading_spikes, readings.READING_SPIKES_SQL),
    (readings.redelivery_dedup, readings.REDELIVERY_DEDUP_SQL),
    (readings.keyed_value_state, readings.KEYED_VALUE_STATE_SQL),
    (readings.keyed_list_state, readings.KEYED_LIST_STATE_SQL),
    (readings.keyed_event_timer, readings.KEYED_EVENT_TIMER_SQL),
    (readings.changelog_retract, readings.CHANGELOG_RETRACT_SQL),
    (readings.changelog_upsert, readings.COUNTS_SQL),
    (readings.file_counts_to_relational, readings.COUNTS_SQL),
    (readings.file_counts_to_search_upsert, readings.SEARCH_COUNTS_SQL),
    (readings.with_event_time, readings.WITH_EVENT_TIME_SQL),
    (readings.with_processing_time, readings.WITH_PROCESSING_TIME_SQL),
    (readings.project_columns, readings.PROJECT_COLUMNS_SQL),
    (readings.filter_equals, readings.FILTER_EQUALS_SQL),
    (readings.sql_view_chain, readings.SQL_VIEW_CHAIN_SQL),
    (readings.side_output_split, readings.SIDE_OUTPUT_SPLIT_SQL),
    (readings.sort_rows, readings.SORT_ROWS_SQL),
    (readings.sink_csv_table, readings.SINK_CSV_TABLE_SQL),
    (streams.restartable_sensor_counts, readings.COUNTS_SQL),
    (lists.sort_int_arrays, lists.SORT_INT_ARRAYS_SQL),
    (lists.reverse_rows, lists.REVERSE_ROWS_SQL),
    (lists.nth_from_end, lists.NTH_FROM_END_SQL),
    (lists.union_sorted, lists.UNION_SORTED_SQL),
    (lists.append_rows, lists.APPEND_ROWS_SQL),
    (lists.update_by_key, lists.UPDATE_BY_KEY_SQL),
    (lists.delete_by_key, lists.DELETE_BY_KEY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_equals_reference_sql(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    problem = compare_with_sql(job(spark, folder), duckdb_views(folder), sql)
    assert problem is None, problem
