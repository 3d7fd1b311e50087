"""Fleet reports over ``sensor_readings`` and the stored table ``sensor_temps``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoflow.operators import fleet
from thermoflow.plans.readings import JUMP_ALERT_SQL
from thermoflow.sources.tables import READINGS, STORED_TEMPS, read_table


def jump_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Jump alerts joined into incidents, so that one fault raises one notice."""
    return fleet.jump_incidents(read_table(spark, folder, READINGS))


def overheat_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of at least 10 seconds above 30 degrees, with their peak."""
    return fleet.overheat_episodes(read_table(spark, folder, READINGS))


def sensor_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """New, active and silent sensors, misspelt ids united."""
    return fleet.sensor_inventory(read_table(spark, folder, READINGS), read_table(spark, folder, STORED_TEMPS))


def readings_without_id(spark: SparkSession, folder: str) -> DataFrame:
    """How many readings the inventory leaves out because they name no sensor."""
    return fleet.readings_without_id(read_table(spark, folder, READINGS))


def sensor_usual_range(spark: SparkSession, folder: str) -> DataFrame:
    """Median and middle 90 % of each sensor's temperatures, to spot bad calibration."""
    return fleet.usual_range(read_table(spark, folder, READINGS))


def watermark_delay_advice(spark: SparkSession, folder: str) -> DataFrame:
    """The watermark delay that each sensor needs."""
    return fleet.watermark_delay_advice(read_table(spark, folder, READINGS))


def minute_series(spark: SparkSession, folder: str) -> DataFrame:
    """All sensors on one grid of minutes, each with its last known temperature of the past 10 minutes."""
    return fleet.minute_series(read_table(spark, folder, READINGS))


def hourly_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature per hour weighted by time, and the time above 30 degrees, so that bursts of readings do not count more."""
    return fleet.hourly_exposure(read_table(spark, folder, READINGS))


def overall_watermark_delay(spark: SparkSession, folder: str) -> DataFrame:
    """The watermark delay that all sensors together need."""
    return fleet.watermark_delay_advice(read_table(spark, folder, READINGS), per_sensor=False)


# DuckDB statements over the same tables that give the same rows.

JUMP_INCIDENTS_SQL = f"""
WITH a AS (SELECT j.*, r.arrival_ts FROM ({JUMP_ALERT_SQL}) j
           JOIN (SELECT DISTINCT seq, arrival_ts FROM sensor_readings) r USING (seq)),
     s AS (SELECT *, coalesce(arrival_ts - lag(arrival_ts) OVER w > INTERVAL 10 MINUTE, true) AS starts FROM a
           WINDOW w AS (PARTITION BY id ORDER BY arrival_ts, seq)),
     n AS (SELECT *, sum(starts::INT) OVER (PARTITION BY id ORDER BY arrival_ts, seq) AS run FROM s),
     g AS (SELECT id, min(arrival_ts) AS started_at, max(arrival_ts) AS ended_at, count(*) AS alerts,
             first(prev_temp ORDER BY arrival_ts, seq) AS temp_before, last(temp ORDER BY arrival_ts, seq) AS temp_after
           FROM n GROUP BY id, run)
SELECT *, CASE WHEN abs(temp_after - temp_before) <= 10 THEN 'spike' ELSE 'shift' END AS kind FROM g
"""

OVERHEAT_EPISODES_SQL = """
WITH r AS (SELECT DISTINCT id, seq, epoch_s, temperature FROM sensor_readings
           WHERE epoch_s IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)),
     p AS (SELECT *, row_number() OVER w - row_number() OVER (PARTITION BY id, temperature > 30 ORDER BY epoch_s, seq) AS island
           FROM r WINDOW w AS (PARTITION BY id ORDER BY epoch_s, seq)),
     s AS (SELECT *, coalesce(epoch_s - lag(epoch_s) OVER (PARTITION BY id, island ORDER BY epoch_s, seq) > 600, false) AS cut
           FROM p WHERE temperature > 30),
     n AS (SELECT *, sum(cut::INT) OVER (PARTITION BY id, island ORDER BY epoch_s, seq) AS part FROM s)
SELECT id, make_timestamp(min(epoch_s) * 1000000) AS start_ts, make_timestamp(max(epoch_s) * 1000000) AS end_ts,
       count(*) AS readings, max(temperature) AS peak_temp
FROM n GROUP BY id, island, part HAVING max(epoch_s) - min(epoch_s) >= 10
"""

_CLEAN = r"""translate(regexp_replace(id, '^["\x00-\x20]+|["\x00-\x20]+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

SENSOR_INVENTORY_SQL = f"""
WITH r AS (SELECT {_CLEAN} AS id, count(DISTINCT seq) AS arrivals, count(DISTINCT id) AS spellings,
             min(epoch_s) AS low, max(epoch_s) AS last_epoch FROM sensor_readings GROUP BY ALL),
     t AS (SELECT {_CLEAN} AS id, min(time) AS stored FROM sensor_temps GROUP BY ALL)
SELECT id, CASE WHEN r.arrivals IS NULL THEN 'silent' WHEN t.stored IS NULL THEN 'new' ELSE 'active' END AS status,
       least(stored, low) AS first_epoch, last_epoch, coalesce(arrivals, 0) AS arrivals, coalesce(spellings, 0) AS spellings
FROM r FULL JOIN t USING (id) WHERE id <> ''
"""

WATERMARK_DELAY_ADVICE_SQL = """
WITH r AS (SELECT DISTINCT id, seq, epoch_s, arrival_ts FROM sensor_readings WHERE epoch_s IS NOT NULL),
     l AS (SELECT id, greatest(coalesce(max(epoch_s) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING
             AND 1 PRECEDING) - epoch_s, 0), 0) AS lag FROM r),
     c AS (SELECT *, count(*) OVER (PARTITION BY id) AS total,
             count(*) OVER (PARTITION BY id) - count(*) OVER (PARTITION BY id ORDER BY lag) AS lost FROM l)
SELECT id, count(*) AS arrivals, count(*) FILTER (lag > 0) AS behind, max(lag) AS max_lag,
       min(lag) FILTER (lost * 100 <= total) AS delay_99, min(lag) FILTER (lost * 1000 <= total) AS delay_999
FROM c GROUP BY id
"""

MINUTE_SERIES_SQL = """
WITH r AS (SELECT * FROM sensor_readings WHERE epoch_s IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)),
     m AS (SELECT id, epoch_s, seq, temperature, unnest(generate_series(0, 9)) * 60 + CAST(ceil(epoch_s / 60.0) AS BIGINT) * 60 AS t FROM r),
     n AS (SELECT *, row_number() OVER (PARTITION BY id, t ORDER BY epoch_s DESC, seq DESC) AS n FROM m WHERE t < epoch_s + 600)
SELECT id, to_timestamp(t) AS minute_ts, temperature, t - epoch_s AS age_s FROM n WHERE n = 1
"""

HOURLY_EXPOSURE_SQL = """
WITH r AS (SELECT id, epoch_s, max_by(temperature, seq) AS temperature FROM sensor_readings
           WHERE epoch_s IS NOT NULL AND isfinite(temperature) GROUP BY ALL),
     s AS (SELECT *, least(epoch_s + 600, coalesce(lead(epoch_s) OVER (PARTITION BY id ORDER BY epoch_s), epoch_s + 600)) AS until FROM r),
     h AS (SELECT *, (epoch_s // 3600 + unnest([0, 1])) * 3600 AS hour FROM s),
     p AS (SELECT *, least(until, hour + 3600) - greatest(epoch_s, hour) AS secs FROM h)
SELECT id, to_timestamp(hour) AS hour_start, CAST(sum(secs) AS BIGINT) AS covered_s, sum(temperature * secs) / sum(secs) AS mean_temp,
       coalesce(CAST(sum(secs) FILTER (temperature > 30) AS BIGINT), 0) AS hot_s
FROM p WHERE secs > 0 GROUP BY ALL
"""
