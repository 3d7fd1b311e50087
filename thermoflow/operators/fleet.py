"""Reports on the sensor fleet: incidents, overheating, inventory, usual ranges and delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.operators.alerts import jump_alerts
from thermoflow.operators.frames import arrival_order, event_order
from thermoflow.operators.keyed_order import HOT_KEY_ROWS, KeyedOrder, Running, keyed_scan, micros_chunk
from thermoflow.operators.lateness import in_calendar, with_watermark_by_seq
from thermoflow.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def jump_incidents(readings: DataFrame, gap_s: int = 600, threshold: float = 10.0, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Jump alerts of a sensor at most ``gap_s`` apart, joined into one incident.

    An incident is a ``spike`` if the temperature came back to within ``threshold`` of where
    it started, otherwise a ``shift``.
    """
    found = jump_alerts(readings, arrival_order(hot_rows), threshold, keep=("seq", "arrival_ts"))
    alerts = materialize(found.withColumn("at", F.unix_micros("arrival_ts")))
    ko = KeyedOrder(["id"], ["at", "seq"], micros_chunk("arrival_ts", 3600), hot_rows)
    s = keyed_scan(alerts, ko, rn=None, lag_cols=["at"], depth=1)
    starts = F.col("at__lag1").isNull() | (F.col("at") - F.col("at__lag1") > gap_s * 1_000_000)
    order = F.struct("at", "seq")
    incidents = _numbered(s, ko, starts).groupBy("id", "run").agg(
        F.min("arrival_ts").alias("started_at"),
        F.max("arrival_ts").alias("ended_at"),
        F.count(F.lit(1)).alias("alerts"),
        F.min_by("prev_temp", order).alias("temp_before"),
        F.max_by("temp", order).alias("temp_after"),
    )
    change = F.abs(F.col("temp_after") - F.col("temp_before"))  # NaN ranks above the threshold
    return incidents.drop("run").withColumn("kind", F.when(change <= threshold, "spike").otherwise("shift"))


def overheat_episodes(
    readings: DataFrame, limit: float = 30.0, gap_s: int = 600, least_s: int = 10, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Longest runs of readings above ``limit``, at most ``gap_s`` apart, that last ``least_s`` or more."""
    usable = F.col("epoch_s").isNotNull() & F.col("temperature").isNotNull() & ~F.isnan("temperature")
    rows = readings.where(usable).dropDuplicates(["seq"]).select("id", "seq", "epoch_s", "temperature")
    ko = event_order(hot_rows)
    s = keyed_scan(rows, ko, rn=None, lag_cols=["epoch_s", "temperature"], depth=1)
    goes_on = (F.col("temperature__lag1") > limit) & (F.col("epoch_s") - F.col("epoch_s__lag1") <= gap_s)
    hot = s.where(F.col("temperature") > limit)
    episodes = _numbered(hot, ko, ~F.coalesce(goes_on, F.lit(False))).groupBy("id", "run").agg(
        F.min("epoch_s").alias("first"), F.max("epoch_s").alias("last"),
        F.count(F.lit(1)).alias("readings"), F.max("temperature").alias("peak_temp"),
    )
    return episodes.where(F.col("last") - F.col("first") >= least_s).select(
        "id", F.timestamp_seconds("first").alias("start_ts"), F.timestamp_seconds("last").alias("end_ts"), "readings", "peak_temp")


def _numbered(rows: DataFrame, ko: KeyedOrder, starts: Column) -> DataFrame:
    """Add ``run``: how many rows of the key up to this one start a run."""
    marked = rows.withColumn("starts", starts.cast("long"))
    return keyed_scan(marked, ko, rn=None, running=[Running("run", "sum", F.col("starts"))])


def clean_id(name: str = "id") -> Column:
    """A sensor id without quotes, spaces and control characters around it, A-Z in lower case."""
    return F.translate(F.regexp_replace(name, r'^["\x00-\x20]+|["\x00-\x20]+\z', ""), UPPER, LOWER)


def readings_without_id(readings: DataFrame) -> DataFrame:
    """One row: how many readings the inventory leaves out because their cleaned id is empty."""
    return readings.where(clean_id() == "").agg(F.count(F.lit(1)).alias("readings"))


def sensor_inventory(readings: DataFrame, stored: DataFrame) -> DataFrame:
    """Every sensor that reports or is stored: ``active`` (both), ``new`` (reports only) or ``silent``."""
    spelt = readings.groupBy("id").agg(  # copies of an arrival share its id, so these counts add up
        F.count_distinct("seq").alias("n"), F.min("epoch_s").alias("low"), F.max("epoch_s").alias("high"))
    seen = spelt.groupBy(clean_id().alias("id")).agg(
        F.min("low").alias("low"), F.max("high").alias("last_epoch"), F.sum("n").alias("arrivals"), F.count(F.lit(1)).alias("spellings"))
    known = stored.groupBy(clean_id().alias("id")).agg(F.min("time").alias("stored_epoch"), F.lit(True).alias("known"))
    status = F.when(F.col("arrivals").isNull(), "silent").when(F.col("known"), "active").otherwise("new")
    return seen.join(known, "id", "full").where(F.col("id") != "").select(
        "id", status.alias("status"), F.least("stored_epoch", "low").alias("first_epoch"), "last_epoch",
        F.coalesce("arrivals", F.lit(0)).alias("arrivals"), F.coalesce("spellings", F.lit(0)).alias("spellings"))


def usual_range(readings: DataFrame) -> DataFrame:
    """Per sensor, approximate 5 %, 50 % and 95 % quantiles of its temperatures, from mergeable sketches."""
    rows = readings.where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    g = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("cnt"), F.percentile_approx("temperature", [0.05, 0.5, 0.95], 1000).alias("q"))
    return g.select("id", "cnt", *(F.col("q")[i].alias(n) for i, n in enumerate(("p05", "p50", "p95"))))


def watermark_delay_advice(readings: DataFrame, per_sensor: bool = True) -> DataFrame:
    """How far readings arrive behind the stream, and the least watermark delay in whole
    seconds that loses at most 1 % and 0.1 % of them; for each sensor or for all together.

    Readings are first counted per sensor and lag, so a busy sensor has at most one row a second of lag.
    """
    rows = readings.where(F.col("epoch_s").isNotNull()).dropDuplicates(["seq"]).select("id", "seq", "epoch_s")
    behind = F.greatest(F.coalesce(F.col("wm") - F.col("epoch_s"), F.lit(0)), F.lit(0)).cast("long")
    keys = ["id"] if per_sensor else []
    lags = with_watermark_by_seq(rows, 0).groupBy(*keys, behind.alias("lag")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*keys)
    later = w.orderBy(F.desc("lag")).rowsBetween(Window.unboundedPreceding, -1)
    lost = lags.select("*", F.sum("n").over(w).alias("total"), F.coalesce(F.sum("n").over(later), F.lit(0)).alias("lost"))
    return lost.groupBy(*keys).agg(
        F.sum("n").alias("arrivals"),
        F.coalesce(F.sum(F.when(F.col("lag") > 0, F.col("n"))), F.lit(0)).alias("behind"),
        F.max("lag").alias("max_lag"),
        F.min(F.when(F.col("lost") * 100 <= F.col("total"), F.col("lag"))).alias("delay_99"),
        F.min(F.when(F.col("lost") * 1000 <= F.col("total"), F.col("lag"))).alias("delay_999"),
    )


def minute_series(readings: DataFrame, hold_s: int = 600) -> DataFrame:
    """Every sensor on one grid of whole minutes: its last known temperature and that one's age, if below ``hold_s``.

    Of the readings before each minute only the last can be carried on, so they are first
    reduced to one per sensor and minute. Null and NaN temperatures are no known ones.
    """
    known = readings.where(F.col("epoch_s").isNotNull() & F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    last = F.max(F.struct("epoch_s", "seq", "temperature")).alias("r")
    minute = F.col("epoch_s") + F.pmod(-F.col("epoch_s"), F.lit(60))
    per_minute = known.groupBy("id", minute.alias("t")).agg(last)
    reached = F.sequence("t", F.col("r.epoch_s") + (hold_s - 1), F.lit(60).cast("long"))
    carried = per_minute.where(F.col("t") < F.col("r.epoch_s") + hold_s).select("id", F.explode(reached).alias("t"), "r")
    series = carried.groupBy("id", "t").agg(F.max("r").alias("r"))
    return series.select("id", F.timestamp_seconds("t").alias("minute_ts"), "r.temperature", (F.col("t") - F.col("r.epoch_s")).alias("age_s"))


def hourly_exposure(readings: DataFrame, limit: float = 30.0, hold_s: int = 600) -> DataFrame:
    """Per sensor and hour, how long a temperature is known, its mean over that time, and the time above ``limit``.

    A reading holds until the sensor's next one, but at most ``hold_s``, which is less than an hour. So
    only readings of the same hour, and the first ones of the next, can end it; these are
    sent along, and no task holds more than a sensor's hour. Of readings at one second the last arrival counts.
    """
    finite = readings.where(F.col("epoch_s").isNotNull() & (F.abs("temperature") < float("inf")))
    seconds = finite.groupBy("id", "epoch_s").agg(F.max_by("temperature", "seq").alias("temperature"))
    hour = F.col("epoch_s") - F.pmod("epoch_s", F.lit(3600))
    early = F.col("epoch_s") - hour < hold_s
    placed = seconds.select("*", F.explode(F.when(early, F.array(hour, hour - 3600)).otherwise(F.array(hour))).alias("h"))
    following = F.lead("epoch_s").over(Window.partitionBy("id", "h").orderBy("epoch_s"))
    held = placed.withColumn("until", F.least(F.coalesce(following, F.col("epoch_s") + hold_s), F.col("epoch_s") + hold_s))
    own = held.where(F.col("epoch_s") < F.col("h") + 3600)
    end = F.col("h") + 3600
    parts = F.array(
        F.struct(F.col("h").alias("hour"), (F.least("until", end) - F.col("epoch_s")).alias("s")),
        F.struct(end.alias("hour"), (F.col("until") - end).alias("s")))
    pieces = own.select("id", "temperature", F.inline(parts)).where((F.col("s") > 0) & in_calendar("hour"))
    return pieces.groupBy("id", F.timestamp_seconds("hour").alias("hour_start")).agg(
        F.sum("s").alias("covered_s"), (F.sum(F.col("temperature") * F.col("s")) / F.sum("s")).alias("mean_temp"),
        F.sum(F.when(F.col("temperature") > limit, F.col("s")).otherwise(0)).alias("hot_s"))
