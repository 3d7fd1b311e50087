"""Relational upserts: the state they leave, computed in Spark, and the JDBC writer.

A stream batch is reduced per key first (one row per id), written to a staging table in
bulk, and merged into the target with one statement, so a replayed batch writes the same
absolute values again and changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_time_last_value(
    readings: DataFrame, order: Column, key: str = "id", time_col: str = "epoch_s", value_col: str = "temperature"
) -> DataFrame:
    """Per key, the first-arriving time and the last-arriving value: ``key, time, tem``."""
    return readings.groupBy(key).agg(
        F.min_by(time_col, order).alias("time"), F.max_by(value_col, order).alias("tem")
    )


def upsert_keep_time(target: DataFrame, batch: DataFrame, key: str = "id") -> DataFrame:
    """The target after upserting ``batch`` (``key, time, tem``): matched rows take the new
    ``tem`` and keep their ``time``; unmatched batch rows are inserted whole."""
    b = batch.select(key, F.col("time").alias("__bt"), F.col("tem").alias("__bv"), F.lit(True).alias("__in"))
    j = target.join(b, key, "full_outer")
    return j.select(
        key,
        F.when(F.col("time").isNotNull() | F.col("__in").isNull(), F.col("time")).otherwise(F.col("__bt")).alias("time"),
        F.when(F.col("__in"), F.col("__bv")).otherwise(F.col("tem")).alias("tem"),
    )


def merge_statement(target: str, staging: str, keys: Sequence[str], update: Sequence[str], insert: Sequence[str]) -> str:
    """Standard SQL ``MERGE`` of a staging table into a target on ``keys``."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{c} = s.{c}" for c in update)
    cols = ", ".join(insert)
    vals = ", ".join(f"s.{c}" for c in insert)
    return (
        f"MERGE INTO {target} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"
    )


def mysql_upsert_statement(target: str, staging: str, update: Sequence[str], insert: Sequence[str]) -> str:
    """MySQL form: ``INSERT ... SELECT ... ON DUPLICATE KEY UPDATE``."""
    cols = ", ".join(insert)
    sets = ", ".join(f"{c} = VALUES({c})" for c in update)
    return f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} ON DUPLICATE KEY UPDATE {sets}"


COUNTS_DDL = "CREATE TABLE IF NOT EXISTS {table} (id VARCHAR(20) NOT NULL, cnt BIGINT NOT NULL, PRIMARY KEY (id))"


def default_table(batch: DataFrame, table: str) -> str | None:
    """The statement that creates an absent target for counts per sensor; None for other results."""
    return COUNTS_DDL.format(table=table) if batch.columns == ["id", "cnt"] else None


def jdbc_upsert(
    batch: DataFrame,
    url: str,
    table: str,
    keys: Sequence[str],
    update: Sequence[str],
    properties: dict[str, str],
    create_sql: str | None = None,
    dialect: str = "merge",
) -> None:
    """Upsert one reduced batch into ``table``: bulk write to ``<table>_staging``, then one
    statement on the driver's JDBC connection. Needs the database's JDBC driver."""
    staging = f"{table}_staging"
    batch.write.mode("overwrite").jdbc(url, staging, properties=properties)
    insert = list(batch.columns)
    sql = (
        merge_statement(table, staging, keys, update, insert)
        if dialect == "merge"
        else mysql_upsert_statement(table, staging, update, insert)
    )
    jvm = batch.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        if create_sql:
            stmt.execute(create_sql)
        stmt.executeUpdate(sql)
    finally:
        conn.close()
