"""Jobs over ordered lists, cache access logs and integer arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoflow.operators import ordering, roster
from thermoflow.session import job_folder
from thermoflow.sinks import files
from thermoflow.sources.tables import CACHE_LOG, INT_ARRAYS, ROSTER, ROSTER_EDITS, read_table


def _entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ROSTER)


def _edits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ROSTER_EDITS)


def sort_int_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Each integer array sorted ascending inside its row."""
    return ordering.sort_arrays(read_table(spark, folder, INT_ARRAYS))


def reverse_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every roster list in reverse order."""
    return ordering.reverse_lists(_entries(spark, folder))


def nth_from_end(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The n-th record from the end of every roster list."""
    return ordering.nth_from_end(_entries(spark, folder), n)


def recent_keys(spark: SparkSession, folder: str, capacity: int = 16) -> DataFrame:
    """Contents of every LRU cache of the given capacity after its access log."""
    return ordering.lru_contents(read_table(spark, folder, CACHE_LOG), capacity)


def union_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Each list merged with its ordered-insert edits by record id."""
    return roster.union_sorted(_entries(spark, folder), _edits(spark, folder))


def append_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each list with its add edits appended in edit order."""
    return roster.append_rows(_entries(spark, folder), _edits(spark, folder))


def update_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each list with its update edits applied by record id."""
    return roster.update_by_key(_entries(spark, folder), _edits(spark, folder))


def delete_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each list with its delete edits applied."""
    return roster.delete_by_key(_entries(spark, folder), _edits(spark, folder))


def apply_roster_edits(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every list after its whole edit log, written back as a table and read from there."""
    target = target or job_folder(spark, "apply_roster_edits")
    files.write_table(roster.apply_edits(_entries(spark, folder), _edits(spark, folder)), target)
    return spark.read.parquet(target)


# Reference SQL -------------------------------------------------------------------------
# DuckDB statements over the same tables that state what each job returns.

SORT_INT_ARRAYS_SQL = "SELECT array_id, list_sort(vals, 'ASC', 'NULLS LAST') AS sorted FROM int_arrays"

REVERSE_ROWS_SQL = """
SELECT list_id, row_number() OVER (PARTITION BY list_id ORDER BY pos DESC) AS rev_pos, pos, hero_id, hero_name
FROM roster_entries
"""

NTH_FROM_END_SQL = f"SELECT list_id, pos, hero_id, hero_name FROM ({REVERSE_ROWS_SQL}) WHERE rev_pos = 3"

UNION_SORTED_SQL = """
WITH m AS (SELECT list_id, hero_id, hero_name, pos AS src_pos, NULL::BIGINT AS src_edit, 0 AS side, pos AS k
           FROM roster_entries
           UNION ALL
           SELECT list_id, hero_id, hero_name, NULL::BIGINT, edit_id, 1, edit_id FROM roster_edits WHERE op = 'add_ordered')
SELECT list_id, row_number() OVER (PARTITION BY list_id ORDER BY hero_id, side, k) AS new_pos,
       hero_id, hero_name, src_pos, src_edit
FROM m
"""

APPEND_ROWS_SQL = """
WITH a AS (SELECT list_id, hero_id, hero_name, row_number() OVER (PARTITION BY list_id ORDER BY edit_id) AS k
           FROM roster_edits WHERE op = 'add'),
     l AS (SELECT list_id, max(pos) AS last FROM roster_entries GROUP BY list_id)
SELECT list_id, pos, hero_id, hero_name FROM roster_entries
UNION ALL
SELECT a.list_id, coalesce(l.last, 0) + a.k, a.hero_id, a.hero_name FROM a LEFT JOIN l USING (list_id)
"""

UPDATE_BY_KEY_SQL = """
WITH u AS (SELECT list_id, hero_id, arg_max(hero_name, edit_id) AS name, true AS hit
           FROM roster_edits WHERE op = 'update' GROUP BY list_id, hero_id)
SELECT e.list_id, e.pos, e.hero_id, CASE WHEN u.hit THEN u.name ELSE e.hero_name END AS hero_name
FROM roster_entries e LEFT JOIN u USING (list_id, hero_id)
"""

DELETE_BY_KEY_SQL = """
WITH d AS (SELECT list_id, hero_id, count(*) AS n FROM roster_edits WHERE op = 'delete' GROUP BY list_id, hero_id),
     r AS (SELECT *, row_number() OVER (PARTITION BY list_id, hero_id ORDER BY pos) AS k FROM roster_entries)
SELECT r.list_id, r.pos, r.hero_id, r.hero_name FROM r LEFT JOIN d USING (list_id, hero_id)
WHERE d.n IS NULL OR r.k > d.n
"""
