"""Laws of the changelogs on the table copy with repeated rows and keys."""

import os

from pyspark.sql import functions as F

from thermoflow.operators import changelog


def test_retract_changelog_laws(spark, data_root):
    readings = spark.read.parquet(os.path.join(data_root, "odd", "sensor_readings.parquet"))
    log = changelog.retract_changelog(readings)
    per_id = log.groupBy("id").agg(
        (F.sum(F.when(F.col("is_add"), 1).otherwise(-1))).alias("net"),
        F.max(F.when(F.col("is_add"), F.col("cnt"))).alias("last_add"),
    )
    counts = changelog.counts(readings)
    joined = per_id.join(counts, "id")
    assert joined.count() == counts.count()
    assert joined.where("net != 1 OR last_add != cnt").count() == 0


def test_upserts_in_any_split_give_the_counts(spark, data_root):
    readings = spark.read.parquet(os.path.join(data_root, "odd", "sensor_readings.parquet"))
    state = None
    totals = None
    for part in range(3):
        batch = readings.where(F.col("seq") % 3 == part)
        totals = batch.groupBy("id").count() if totals is None else (
            totals.unionByName(batch.groupBy("id").count()).groupBy("id").agg(F.sum("count").alias("count"))
        )
        touched = batch.select("id").distinct()
        changed = totals.join(touched, "id").select("id", F.col("count").alias("cnt"))
        state = changelog.apply_upserts(state, changelog.upsert_messages(changed))
        state = changelog.apply_upserts(state, changelog.upsert_messages(changed))
    want = changelog.counts(readings)
    got = {r.id: r.cnt for r in state.collect()}
    assert got == {r.id: r.cnt for r in want.collect()}
