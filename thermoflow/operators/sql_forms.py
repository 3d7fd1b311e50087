"""The same queries written in Spark SQL over a registered view of readings.

The view needs ``id``, ``epoch_s``, ``temperature`` and ``seq``. Spark SQL has no
``TUMBLE``/``HOP``/``SESSION`` group functions; ``window`` and ``session_window`` in
``GROUP BY`` express them (note ``window(ts, size, slide)``: size before slide). The plans
are the same as the DataFrame forms, so Catalyst optimises both alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_EVENT_TIME = "(SELECT *, timestamp_seconds(epoch_s) AS ts FROM {view} WHERE epoch_s IS NOT NULL) AS r"


def count_by_id(spark: SparkSession, view: str) -> DataFrame:
    """``id, cnt``: readings per sensor."""
    return spark.sql(f"SELECT id, count(id) AS cnt FROM {view} GROUP BY id")


def tumble_counts(spark: SparkSession, view: str, size: str = "10 seconds") -> DataFrame:
    """``id, window_start, window_end, cnt`` per event-time tumbling window."""
    return spark.sql(
        f"""SELECT id, window.start AS window_start, window.end AS window_end, count(*) AS cnt
            FROM {_EVENT_TIME.format(view=view)} GROUP BY id, window(ts, '{size}')"""
    )


def slide_counts(spark: SparkSession, view: str, size: str = "10 minutes", slide: str = "5 minutes") -> DataFrame:
    """``id, window_start, window_end, cnt, sum_temp`` per sliding event-time window."""
    return spark.sql(
        f"""SELECT id, window.start AS window_start, window.end AS window_end, count(*) AS cnt,
                   sum(temperature) AS sum_temp
            FROM {_EVENT_TIME.format(view=view)} GROUP BY id, window(ts, '{size}', '{slide}')"""
    )


def session_counts(spark: SparkSession, view: str, gap: str = "10 minutes") -> DataFrame:
    """``id, session_start, session_end, cnt, sum_temp`` per event-time session.

    Spark plans a batch ``session_window`` by sensor alone; ``operators.sessions`` is the
    form that splits a hot sensor across tasks.
    """
    return spark.sql(
        f"""SELECT id, session_window.start AS session_start, session_window.end AS session_end,
                   count(*) AS cnt, sum(temperature) AS sum_temp
            FROM {_EVENT_TIME.format(view=view)} GROUP BY id, session_window(ts, '{gap}')"""
    )


def moving_avg(spark: SparkSession, view: str, preceding: int = 2) -> DataFrame:
    """``id, rn, seq, ts, cnt, avg_temp`` with a named window of ``preceding`` rows.

    A per-sensor window runs in one task per sensor; ``operators.frames.moving_avg`` is the
    form that splits a hot sensor across tasks.
    """
    return spark.sql(
        f"""SELECT id, row_number() OVER byid AS rn, seq, ts, count(*) OVER frame AS cnt,
                   avg(temperature) OVER frame AS avg_temp
            FROM {_EVENT_TIME.format(view=view)}
            WINDOW byid AS (PARTITION BY id ORDER BY ts, seq),
                   frame AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN {preceding} PRECEDING AND CURRENT ROW)"""
    )
