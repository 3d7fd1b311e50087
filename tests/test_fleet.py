"""Fleet reports equal their reference SQL; quantiles keep their rank error."""

import math
import os

import pytest

from tests.support import compare_with_sql, duckdb_views
from thermoflow.operators import fleet as operators
from thermoflow.plans import fleet
from thermoflow.sources.tables import READINGS, read_table

CASES = [
    (fleet.jump_incidents, fleet.JUMP_INCIDENTS_SQL),
    (fleet.overheat_episodes, fleet.OVERHEAT_EPISODES_SQL),
    (fleet.sensor_inventory, fleet.SENSOR_INVENTORY_SQL),
    (fleet.watermark_delay_advice, fleet.WATERMARK_DELAY_ADVICE_SQL),
    (fleet.minute_series, fleet.MINUTE_SERIES_SQL),
    (fleet.hourly_exposure, fleet.HOURLY_EXPOSURE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize(("job", "sql"), CASES, ids=[job.__name__ for job, _ in CASES])
def test_report_equals_reference_sql(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    problem = compare_with_sql(job(spark, folder), duckdb_views(folder), sql)
    assert problem is None, problem


@pytest.mark.parametrize(("report", "sql"), [
    (operators.jump_incidents, fleet.JUMP_INCIDENTS_SQL), (operators.overheat_episodes, fleet.OVERHEAT_EPISODES_SQL)])
def test_periods_survive_the_split_of_busy_sensors(spark, data_root, report, sql):
    folder = os.path.join(data_root, "sf0.001")
    found = report(read_table(spark, folder, READINGS), hot_rows=20)
    problem = compare_with_sql(found, duckdb_views(folder), sql)
    assert problem is None, problem


def test_usual_range_keeps_its_rank_error(spark, data_root):
    folder = os.path.join(data_root, "odd")
    temps = {}
    for r in read_table(spark, folder, READINGS).select("id", "temperature").collect():
        if r.temperature is not None and not math.isnan(r.temperature):
            temps.setdefault(r.id, []).append(r.temperature)
    rows = fleet.sensor_usual_range(spark, folder).collect()
    assert {r.id: r.cnt for r in rows} == {k: len(v) for k, v in temps.items()}
    for r in rows:
        own = sorted(temps[r.id])
        for q, value in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            low, high = (min(max(math.ceil((q + e) * r.cnt), 1), r.cnt) for e in (-0.01, 0.01))
            assert own[low - 1] <= value <= own[high - 1]
