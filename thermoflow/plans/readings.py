"""Jobs over the typed reading table ``sensor_readings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.operators import changelog, frames, lateness, projections, sessions, state, windows
from thermoflow.operators.alerts import jump_alerts, rise_alerts, spikes
from thermoflow.operators.ordering import sort_by_temperature
from thermoflow.session import job_folder, materialize
from thermoflow.sinks import files, topics
from thermoflow.sources.tables import READINGS, read_table


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, READINGS)


# Group windows -------------------------------------------------------------------------

def tumble_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor per 10-second event-time tumbling window."""
    return windows.tumble_counts(_readings(spark, folder), "10 seconds")


def tumble_proc_time(spark: SparkSession, folder: str) -> DataFrame:
    """Count and temperature sum per sensor per 10-minute arrival-time window."""
    return windows.tumble_arrivals(_readings(spark, folder), "10 minutes")


def slide_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Count and temperature sum per sensor, 10-minute event-time windows every 5 minutes."""
    return windows.slide_event(_readings(spark, folder), "10 minutes", "5 minutes")


def slide_proc_time(spark: SparkSession, folder: str) -> DataFrame:
    """Count and temperature sum per sensor, 10-minute arrival-time windows every 5 minutes."""
    return windows.slide_arrivals(_readings(spark, folder), "10 minutes", "5 minutes")


def window_max_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Maximum temperature per sensor per 10 s with the reducer's output time."""
    return windows.window_max_reduce(_readings(spark, folder), "10 seconds")


def window_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature per sensor per 10 s from a mergeable accumulator."""
    return windows.window_avg(_readings(spark, folder), "10 seconds")


def daily_sensor_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, highest and mean temperature per sensor per UTC day."""
    return windows.daily_summary(_readings(spark, folder))


def window_properties_chain(spark: SparkSession, folder: str) -> DataFrame:
    """10-second maxima rolled up into hourly windows by their time attribute."""
    return windows.window_chain(_readings(spark, folder), "10 seconds", "1 hour")


def session_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time sessions per sensor with a 10-minute gap."""
    return sessions.event_sessions(_readings(spark, folder), 600)


def session_proc_time(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival-time sessions per sensor with a 10-minute gap."""
    return sessions.arrival_sessions(_readings(spark, folder), 600)


def sensor_pause_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every silence of more than 10 minutes in a sensor's event time, with its length."""
    return sessions.pauses(_readings(spark, folder), 600)


def tumble_count(spark: SparkSession, folder: str) -> DataFrame:
    """Complete blocks of ten arrivals per sensor with their temperature sums."""
    n = state.number_readings_with(_readings(spark, folder), ["temperature"])
    block = F.floor((F.col("n") - 1) / 10).cast("long") + 1
    g = n.groupBy("id", block.alias("block_no")).agg(
        F.count(F.lit(1)).alias("__rows"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.sum("temperature").alias("sum_temp"),
    )
    return g.where(F.col("__rows") == 10).select("id", "block_no", "first_seq", "last_seq", "sum_temp")


def slide_count(spark: SparkSession, folder: str) -> DataFrame:
    """Every fifth arrival of a sensor, the temperature sum of its last ten arrivals."""
    f = frames.rows_frame(_readings(spark, folder), frames.arrival_order(), 9)
    return f.where(F.col("rn") % 5 == 0).select(
        "id", F.col("rn").alias("row_no"), "cnt", "sum_temp"
    )


# OVER frames ---------------------------------------------------------------------------

def over_moving_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean of each reading and the two before it, event-time order."""
    return frames.moving_avg(_readings(spark, folder), 2)


def over_unbounded_range_event(spark: SparkSession, folder: str) -> DataFrame:
    return frames.unbounded_range_event(_readings(spark, folder))


def over_unbounded_range_proc(spark: SparkSession, folder: str) -> DataFrame:
    return frames.unbounded_range_arrival(_readings(spark, folder))


def over_unbounded_rows_event(spark: SparkSession, folder: str) -> DataFrame:
    return frames.unbounded_rows_event(_readings(spark, folder))


def over_unbounded_rows_proc(spark: SparkSession, folder: str) -> DataFrame:
    return frames.unbounded_rows_arrival(_readings(spark, folder))


def over_bounded_range_event(spark: SparkSession, folder: str) -> DataFrame:
    return frames.bounded_range_event(_readings(spark, folder), 60)


def over_bounded_range_proc(spark: SparkSession, folder: str) -> DataFrame:
    return frames.bounded_range_arrival(_readings(spark, folder), 60)


def over_bounded_rows_event(spark: SparkSession, folder: str) -> DataFrame:
    return frames.bounded_rows_event(_readings(spark, folder), 10)


def over_bounded_rows_proc(spark: SparkSession, folder: str) -> DataFrame:
    return frames.bounded_rows_arrival(_readings(spark, folder), 10)


def stream_over_moving_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Three-reading moving average over readings a 500 s watermark did not drop."""
    kept = materialize(lateness.drop_behind_watermark(_readings(spark, folder), 500))
    return frames.moving_avg(kept, 2)


# Alerts, state and changelogs ----------------------------------------------------------

def jump_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive arrivals of a sensor more than 10 degrees apart."""
    return jump_alerts(_readings(spark, folder), frames.arrival_order(), 10.0)


def reading_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Readings more than 10 degrees above, or below, both neighbouring arrivals."""
    return spikes(_readings(spark, folder), frames.arrival_order(), 10.0)


def rise_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Rises with no fall for 10 s of arrival time."""
    return rise_alerts(_readings(spark, folder), frames.arrival_order(), "arrival_ts", 10)


def keyed_value_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's readings numbered in arrival order."""
    return state.number_readings(_readings(spark, folder))


def keyed_list_state(spark: SparkSession, folder: str) -> DataFrame:
    """Temperatures of each sensor's last five arrivals."""
    return state.last_temperatures(_readings(spark, folder), 5)


def keyed_event_timer(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sensor counts flushed by an event-time timer 60 s after the latest event time."""
    return state.timer_flushes(_readings(spark, folder), 3, 60)


def changelog_retract(spark: SparkSession, folder: str) -> DataFrame:
    """Retract changelog of the running count per sensor."""
    return changelog.retract_changelog(_readings(spark, folder))


def changelog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Final state of the upsert changelog of counts per sensor."""
    return changelog.counts(_readings(spark, folder))


def changelog_append(spark: SparkSession, folder: str) -> DataFrame:
    """10-second counts emitted once when a 1-second watermark closes each window."""
    return changelog.append_window_counts(_readings(spark, folder), 1, 10)


def file_counts_to_relational(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per sensor, the state a relational table keyed by id holds."""
    return changelog.counts(_readings(spark, folder))


def file_counts_to_search_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """One search document per sensor with its reading count."""
    return changelog.counts(_readings(spark, folder)).select("id", F.col("cnt").alias("count"))


# Watermarks and late data --------------------------------------------------------------

def watermark_bounded(spark: SparkSession, folder: str) -> DataFrame:
    """The watermark before each arrival, with a 3-second delay."""
    return lateness.watermarks(_readings(spark, folder), 3)


def lateness_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each arrival's lateness class for its 10-second window."""
    return lateness.lateness_classes(_readings(spark, folder), 3, 10, 60)


def late_side_output(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals too late for their window, as a tagged side output."""
    return lateness.late_side_output(_readings(spark, folder), 3, 10, 60)


def stream_late_window_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Every firing of 10-second window means under 60 s of allowed lateness."""
    timed = _readings(spark, folder).where(F.col("epoch_s").isNotNull())
    marked = materialize(lateness.with_watermark_by_seq(timed, 3))
    f = lateness.window_firings(marked, ["seq"], 10, 60)
    return f.select("id", "window_start", "firing", "n", "avg_temp")


def stream_session_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions (10-minute gap) over readings a 500 s watermark did not drop."""
    kept = materialize(lateness.drop_behind_watermark(_readings(spark, folder), 500))
    s = sessions.event_sessions(kept, 600)
    return s.select("id", "session_start", "session_end", "cnt")


# Projections and SQL -------------------------------------------------------------------

def with_event_time(spark: SparkSession, folder: str) -> DataFrame:
    return projections.with_event_time(_readings(spark, folder))


def with_processing_time(spark: SparkSession, folder: str) -> DataFrame:
    return projections.with_processing_time(_readings(spark, folder))


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    return projections.project_columns(_readings(spark, folder))


def redelivery_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Readings without those that arrived again within two hours, so that resends do not inflate counts."""
    columns = ["id", "epoch_s", "temperature", "seq", "arrival_ts"]
    return projections.without_redeliveries(_readings(spark, folder).select(*columns))


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    return projections.filter_equals(_readings(spark, folder), "tx000001")


def sql_view_chain(spark: SparkSession, folder: str) -> DataFrame:
    return projections.sql_view_chain(spark, _readings(spark, folder))


def side_output_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading tagged main, high (> 30) or invalid."""
    return projections.tag_by_threshold(_readings(spark, folder), 30.0)


def sort_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All readings in ascending temperature order, stable by arrival."""
    return sort_by_temperature(_readings(spark, folder))


# Sinks ---------------------------------------------------------------------------------

def sink_csv_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Append ``id, temperature`` of every reading as CSV and read the folder back."""
    target = target or job_folder(spark, "sink_csv_table")
    files.append_csv(_readings(spark, folder).select("id", "temperature"), target)
    return files.read_csv(spark, target, "id string, temperature double")


def sink_topic_csv_table(
    spark: SparkSession, folder: str, topic: str = "sensor-readings-csv", bootstrap_servers: str | None = None
) -> DataFrame:
    """One CSV message per reading for an output topic: ``seq, value``."""
    messages = _readings(spark, folder).select("seq", topics.csv_message().alias("value"))
    if bootstrap_servers:
        topics.publish(messages.select("value"), bootstrap_servers, topic)
    return messages


# Reference SQL -------------------------------------------------------------------------
# DuckDB statements over the same tables (registered as views under their names) that
# state what each job returns; the tests compare the jobs with them.

_EVENT = "SELECT *, to_timestamp(epoch_s) AS ts FROM sensor_readings WHERE epoch_s IS NOT NULL"

TUMBLE_EVENT_TIME_SQL = """
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, count(*) AS cnt
FROM (SELECT id, floor(epoch_s / 10)::BIGINT * 10 AS s FROM sensor_readings WHERE epoch_s IS NOT NULL)
GROUP BY id, s
"""

TUMBLE_PROC_TIME_SQL = """
SELECT id, w AS window_start, w + INTERVAL 10 MINUTE AS window_end, count(*) AS cnt, sum(temperature) AS sum_temp
FROM (SELECT *, arrival_ts - to_microseconds(epoch_us(arrival_ts) % 600000000) AS w FROM sensor_readings)
GROUP BY id, w
"""

SLIDE_EVENT_TIME_SQL = """
WITH b AS (SELECT id, temperature, floor(epoch_s / 300)::BIGINT * 300 AS s FROM sensor_readings
           WHERE epoch_s IS NOT NULL),
     w AS (SELECT id, temperature, s FROM b UNION ALL SELECT id, temperature, s - 300 FROM b)
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 600) AS window_end,
       count(*) AS cnt, sum(temperature) AS sum_temp
FROM w GROUP BY id, s
"""

SLIDE_PROC_TIME_SQL = """
WITH b AS (SELECT id, temperature, arrival_ts - to_microseconds(epoch_us(arrival_ts) % 300000000) AS s
           FROM sensor_readings),
     w AS (SELECT id, temperature, s FROM b UNION ALL SELECT id, temperature, s - INTERVAL 5 MINUTE FROM b)
SELECT id, s AS window_start, s + INTERVAL 10 MINUTE AS window_end, count(*) AS cnt, sum(temperature) AS sum_temp
FROM w GROUP BY id, s
"""

WINDOW_MAX_REDUCE_SQL = """
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, count(*) AS cnt,
       max(temperature) AS max_temp,
       arg_max(epoch_s, seq) + CASE WHEN count(*) > 1 THEN 1 ELSE 0 END AS out_epoch
FROM (SELECT *, floor(epoch_s / 10)::BIGINT * 10 AS s FROM sensor_readings WHERE epoch_s IS NOT NULL)
GROUP BY id, s
"""

WINDOW_AVG_SQL = """
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end,
       count(temperature) AS n, avg(temperature) AS avg_temp
FROM (SELECT *, floor(epoch_s / 10)::BIGINT * 10 AS s FROM sensor_readings WHERE epoch_s IS NOT NULL)
GROUP BY id, s
"""

DAILY_SENSOR_SUMMARY_SQL = """
SELECT id, to_timestamp(d) AS day_start, count(*) AS cnt, max(temperature) AS max_temp, avg(temperature) AS avg_temp
FROM (SELECT *, floor(epoch_s / 86400)::BIGINT * 86400 AS d FROM sensor_readings WHERE epoch_s IS NOT NULL)
GROUP BY id, d
"""

WINDOW_PROPERTIES_CHAIN_SQL = """
WITH w AS (SELECT id, floor(epoch_s / 10)::BIGINT * 10 AS s, count(*) AS readings, max(temperature) AS m
           FROM sensor_readings WHERE epoch_s IS NOT NULL GROUP BY 1, 2),
     h AS (SELECT *, floor(((s + 10) * 1000000 - 1) / 3600000000)::BIGINT * 3600 AS hs FROM w)
SELECT id, to_timestamp(hs) AS hour_start, to_timestamp(hs + 3600) AS hour_end, count(*) AS windows,
       sum(readings) AS readings, max(m) AS max_temp
FROM h GROUP BY id, hs
"""


def _sessions_sql(time_us: str, source: str, extra: str = ", sum(temperature) AS sum_temp") -> str:
    return f"""
WITH t AS (SELECT *, {time_us} AS tu FROM {source}),
     f AS (SELECT *, CASE WHEN lag(tu) OVER (PARTITION BY id ORDER BY tu) IS NULL
                            OR tu - lag(tu) OVER (PARTITION BY id ORDER BY tu) > 600000000 THEN 1 ELSE 0 END AS nw
           FROM t),
     g AS (SELECT *, sum(nw) OVER (PARTITION BY id ORDER BY tu ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT id, make_timestamp(min(tu))::TIMESTAMPTZ AS session_start,
       make_timestamp(max(tu) + 600000000)::TIMESTAMPTZ AS session_end, count(*) AS cnt{extra}
FROM g GROUP BY id, sid
"""


SESSION_EVENT_TIME_SQL = _sessions_sql("epoch_s * 1000000", "sensor_readings WHERE epoch_s IS NOT NULL")
SESSION_PROC_TIME_SQL = _sessions_sql("epoch_us(arrival_ts)", "sensor_readings")

SENSOR_PAUSE_REPORT_SQL = """
SELECT id, to_timestamp(prev) AS pause_start, to_timestamp(epoch_s) AS pause_end, epoch_s - prev AS pause_s
FROM (SELECT id, epoch_s, lag(epoch_s) OVER (PARTITION BY id ORDER BY epoch_s, seq) AS prev
      FROM sensor_readings WHERE epoch_s IS NOT NULL)
WHERE epoch_s - prev > 600
"""

TUMBLE_COUNT_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM sensor_readings)
SELECT id, (rn - 1) // 10 + 1 AS block_no, min(seq) AS first_seq, max(seq) AS last_seq, sum(temperature) AS sum_temp
FROM n GROUP BY id, (rn - 1) // 10 + 1 HAVING count(*) = 10
"""

SLIDE_COUNT_SQL = """
SELECT id, rn AS row_no, cnt, sum_temp FROM (
  SELECT id, row_number() OVER w AS rn, count(*) OVER f AS cnt, sum(temperature) OVER f AS sum_temp
  FROM sensor_readings
  WINDOW w AS (PARTITION BY id ORDER BY seq), f AS (PARTITION BY id ORDER BY seq ROWS 9 PRECEDING))
WHERE rn % 5 = 0
"""


def _over_sql(source: str, order: str, frame: str, cols: str, time_col: str) -> str:
    return f"""
SELECT id, row_number() OVER (PARTITION BY id ORDER BY {order}) AS rn, seq{time_col},
       count(*) OVER f AS cnt, {cols}
FROM ({source}) WINDOW f AS (PARTITION BY id ORDER BY {frame})
"""


_SUM_MIN = "sum(temperature) OVER f AS sum_temp, min(temperature) OVER f AS min_temp"
OVER_MOVING_AVG_SQL = _over_sql(_EVENT, "ts, seq", "ts, seq ROWS 2 PRECEDING", "avg(temperature) OVER f AS avg_temp", ", ts")
OVER_UNBOUNDED_RANGE_EVENT_SQL = _over_sql(_EVENT, "ts, seq", "epoch_s RANGE UNBOUNDED PRECEDING", _SUM_MIN, ", ts")
OVER_UNBOUNDED_RANGE_PROC_SQL = _over_sql(
    "SELECT *, epoch_us(arrival_ts) AS au FROM sensor_readings", "arrival_ts, seq", "au RANGE UNBOUNDED PRECEDING",
    _SUM_MIN, ", arrival_ts")
OVER_UNBOUNDED_ROWS_EVENT_SQL = _over_sql(_EVENT, "ts, seq", "ts, seq ROWS UNBOUNDED PRECEDING", _SUM_MIN, ", ts")
OVER_UNBOUNDED_ROWS_PROC_SQL = _over_sql("SELECT * FROM sensor_readings", "seq", "seq ROWS UNBOUNDED PRECEDING", _SUM_MIN, "")
OVER_BOUNDED_RANGE_EVENT_SQL = _over_sql(_EVENT, "ts, seq", "epoch_s RANGE 60 PRECEDING", _SUM_MIN, ", ts")
OVER_BOUNDED_RANGE_PROC_SQL = _over_sql(
    "SELECT *, epoch_us(arrival_ts) AS au FROM sensor_readings", "seq", "au RANGE 60000000 PRECEDING",
    _SUM_MIN, ", arrival_ts")
OVER_BOUNDED_ROWS_EVENT_SQL = _over_sql(_EVENT, "ts, seq", "ts, seq ROWS 10 PRECEDING", _SUM_MIN, ", ts")
OVER_BOUNDED_ROWS_PROC_SQL = _over_sql("SELECT * FROM sensor_readings", "seq", "seq ROWS 10 PRECEDING", _SUM_MIN, "")


def _wm_sql(delay: int, where: str = "epoch_s IS NOT NULL") -> str:
    return f"""
SELECT *, max(epoch_s) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay} AS wm
FROM (SELECT DISTINCT * FROM sensor_readings WHERE {where})
"""


def _kept_sql(delay: int) -> str:
    return f"""
WITH a AS (SELECT seq, max(epoch_s) AS e FROM sensor_readings WHERE epoch_s IS NOT NULL GROUP BY seq),
     m AS (SELECT seq, max(e) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay} AS wm FROM a)
SELECT r.* FROM sensor_readings r JOIN m USING (seq)
WHERE r.epoch_s IS NOT NULL AND (m.wm IS NULL OR r.epoch_s >= m.wm)
"""


STREAM_OVER_MOVING_AVG_SQL = _over_sql(
    f"SELECT *, to_timestamp(epoch_s) AS ts FROM ({_kept_sql(500)})", "ts, seq", "ts, seq ROWS 2 PRECEDING",
    "avg(temperature) OVER f AS avg_temp", ", ts")

STREAM_SESSION_COUNTS_SQL = _sessions_sql("epoch_s * 1000000", f"({_kept_sql(500)})", "")

WATERMARK_BOUNDED_SQL = """
WITH a AS (SELECT seq, any_value(epoch_s) AS epoch_s FROM sensor_readings GROUP BY seq)
SELECT seq, epoch_s, max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm_before
FROM a
"""

LATENESS_CLASSES_SQL = f"""
WITH c AS (SELECT *, floor(epoch_s / 10)::BIGINT * 10 + 10 AS e FROM ({_wm_sql(3)}))
SELECT seq, id, epoch_s, to_timestamp(e) AS window_end, wm,
       CASE WHEN wm IS NULL OR wm < e THEN 'on_time' WHEN wm < e + 60 THEN 'late' ELSE 'too_late' END AS class
FROM c
"""

LATE_SIDE_OUTPUT_SQL = f"""
WITH c AS (SELECT *, floor(epoch_s / 10)::BIGINT * 10 + 10 AS e FROM ({_wm_sql(3)}))
SELECT seq, id, epoch_s, temperature, arrival_ts, 'too_late' AS tag FROM c WHERE wm >= e + 60
"""

CHANGELOG_APPEND_SQL = f"""
WITH c AS (SELECT r.*, floor(r.epoch_s / 10)::BIGINT * 10 AS s, w.wm
           FROM sensor_readings r JOIN (SELECT seq, wm FROM ({_wm_sql(1)})) w USING (seq))
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, count(*) AS cnt
FROM c WHERE wm IS NULL OR s + 10 > wm GROUP BY id, s
"""

STREAM_LATE_WINDOW_AVG_SQL = f"""
WITH c AS (SELECT r.*, floor(r.epoch_s / 10)::BIGINT * 10 AS s, w.wm
           FROM sensor_readings r JOIN (SELECT seq, wm FROM ({_wm_sql(3)})) w USING (seq)),
     k AS (SELECT *, CASE WHEN wm IS NULL OR wm < s + 10 THEN 0 WHEN wm < s + 70 THEN 1 ELSE 2 END AS cls FROM c),
     f AS (SELECT id, s, count(temperature) AS n0, sum(temperature) AS s0, count(*) AS c0 FROM k WHERE cls = 0 GROUP BY id, s),
     l AS (SELECT id, s, row_number() OVER w AS j, count(temperature) OVER w AS n1, sum(temperature) OVER w AS s1
           FROM k WHERE cls = 1 WINDOW w AS (PARTITION BY id, s ORDER BY seq ROWS UNBOUNDED PRECEDING))
SELECT id, to_timestamp(s) AS window_start, 1 AS firing, n0 AS n, s0 / nullif(n0, 0) AS avg_temp FROM f
UNION ALL
SELECT l.id, to_timestamp(l.s), (l.j + CASE WHEN f.c0 IS NULL THEN 0 ELSE 1 END)::INTEGER,
       coalesce(f.n0, 0) + l.n1,
       (CASE WHEN f.s0 IS NULL THEN l.s1 WHEN l.s1 IS NULL THEN f.s0 ELSE f.s0 + l.s1 END)
         / nullif(coalesce(f.n0, 0) + l.n1, 0)
FROM l LEFT JOIN f USING (id, s)
"""

JUMP_ALERT_SQL = """
SELECT seq, id, prev_temp, temperature AS temp FROM (
  SELECT *, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS prev_temp
  FROM sensor_readings WHERE temperature IS NOT NULL)
WHERE prev_temp IS NOT NULL AND NOT isnan(abs(temperature - prev_temp)) AND abs(temperature - prev_temp) > 10
"""

# NaN is tested through the text of the value: DuckDB may fold isnan() on a column whose
# Parquet statistics carry no NaN count.
REDELIVERY_DEDUP_SQL = """
WITH arrivals AS (SELECT DISTINCT id, epoch_s, temperature, seq, arrival_ts FROM sensor_readings)
SELECT * FROM arrivals a WHERE NOT EXISTS (
  SELECT 1 FROM arrivals b WHERE b.id = a.id AND b.epoch_s = a.epoch_s
    AND b.temperature IS NOT DISTINCT FROM a.temperature
    AND (b.arrival_ts, b.seq) < (a.arrival_ts, a.seq) AND b.arrival_ts >= a.arrival_ts - INTERVAL 2 HOUR)
"""

READING_SPIKES_SQL = """
SELECT seq, id, prev_temp, temperature AS temp, next_temp FROM (
  SELECT *, lag(temperature) OVER w AS prev_temp, lead(temperature) OVER w AS next_temp
  FROM (SELECT DISTINCT seq, id, temperature FROM sensor_readings WHERE temperature IS NOT NULL)
  WINDOW w AS (PARTITION BY id ORDER BY seq))
WHERE prev_temp IS NOT NULL AND next_temp IS NOT NULL
  AND lower(CAST(prev_temp AS VARCHAR)) NOT LIKE '%nan%'
  AND lower(CAST(temperature AS VARCHAR)) NOT LIKE '%nan%'
  AND lower(CAST(next_temp AS VARCHAR)) NOT LIKE '%nan%'
  AND ((temperature - prev_temp > 10 AND temperature - next_temp > 10)
    OR (prev_temp - temperature > 10 AND next_temp - temperature > 10))
"""

KEYED_VALUE_STATE_SQL = "SELECT id, row_number() OVER (PARTITION BY id ORDER BY seq) AS n, seq FROM sensor_readings"

KEYED_LIST_STATE_SQL = """
SELECT id, list(temperature ORDER BY seq)[-5:] AS last_temps, max(seq) AS last_seq FROM sensor_readings GROUP BY id
"""

KEYED_EVENT_TIMER_SQL = f"""
WITH w AS (SELECT r.id, r.seq, r.epoch_s, m.wm FROM sensor_readings r
           JOIN (SELECT seq, wm FROM ({_wm_sql(3)})) m USING (seq) WHERE r.epoch_s IS NOT NULL),
     l AS (SELECT *, max(epoch_s) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
           FROM w),
     s AS (SELECT *, sum(CASE WHEN latest + 60 <= wm THEN 1 ELSE 0 END)
                       OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) + 1 AS flush_no FROM l)
SELECT id, flush_no, count(*) AS cnt, max(epoch_s) AS last_epoch FROM s GROUP BY id, flush_no
"""

CHANGELOG_RETRACT_SQL = """
WITH n AS (SELECT id, seq, row_number() OVER (PARTITION BY id ORDER BY seq) AS k FROM sensor_readings)
SELECT id, k AS cnt, true AS is_add, seq FROM n
UNION ALL SELECT id, k - 1, false, seq FROM n WHERE k > 1
"""

COUNTS_SQL = "SELECT id, count(*) AS cnt FROM sensor_readings GROUP BY id"
SEARCH_COUNTS_SQL = "SELECT id, count(*) AS count FROM sensor_readings GROUP BY id"

WITH_EVENT_TIME_SQL = (
    "SELECT seq, id, to_timestamp(epoch_s) AS ts, temperature AS temp FROM sensor_readings WHERE epoch_s IS NOT NULL"
)
WITH_PROCESSING_TIME_SQL = "SELECT seq, id, temperature AS temp, epoch_s AS ts, arrival_ts AS pt FROM sensor_readings"
PROJECT_COLUMNS_SQL = "SELECT id FROM (SELECT id, temperature FROM sensor_readings)"
FILTER_EQUALS_SQL = (
    "SELECT seq, id, temperature AS temp FROM sensor_readings WHERE epoch_s IS NOT NULL AND id = 'tx000001'"
)
SQL_VIEW_CHAIN_SQL = "SELECT id, epoch_s FROM (SELECT id, epoch_s, temperature FROM sensor_readings)"
SIDE_OUTPUT_SPLIT_SQL = """
SELECT seq, id, temperature, CASE WHEN temperature IS NULL OR isnan(temperature) THEN 'invalid'
                                  WHEN temperature > 30 THEN 'high' ELSE 'main' END AS tag
FROM sensor_readings
"""
SORT_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY CASE WHEN temperature = 0 THEN 0.0 ELSE temperature END ASC NULLS LAST, seq) AS pos,
       seq, id, temperature
FROM sensor_readings
"""
SINK_CSV_TABLE_SQL = "SELECT id, temperature FROM sensor_readings"
