"""Edits of ordered lists held as rows ``(list_id, pos, hero_id, hero_name)``.

Each edit kind alone is a join or a numbering: appends number the new rows after the
list's last position, ordered inserts merge by record id, renames join on the id and
deletions remove the first matching rows by position. Applying a mixed log in order is
inherently sequential within a list (a deletion removes whatever row is first *at that
moment*), so ``apply_edits`` replays each edited list's log in one pandas task, lists in
parallel; lists without edits are only renumbered, in Spark.
"""

from __future__ import annotations


import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.operators.keyed_order import HOT_KEY_ROWS, KeyedOrder, keyed_scan, value_chunk
from thermoflow.functions.shipping import ship_by_value

ship_by_value(__name__)

ROW_COLUMNS = ["list_id", "pos", "hero_id", "hero_name"]
ID_CHUNK = 1 << 12
EDIT_CHUNK = 1 << 16


def union_sorted(entries: DataFrame, edits: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Each list merged with its ordered-insert edits, ordered by ``hero_id``; among equal
    ids the existing rows come first by ``pos``, then the edits by ``edit_id``."""
    rows = entries.select(
        "list_id", "hero_id", "hero_name", F.col("pos").alias("src_pos"), F.lit(None).cast("long").alias("src_edit"),
        F.lit(0).alias("__side"), F.col("pos").alias("__k"),
    )
    inserts = edits.where(F.col("op") == "add_ordered").select(
        "list_id", "hero_id", "hero_name", F.lit(None).cast("long").alias("src_pos"), F.col("edit_id").alias("src_edit"),
        F.lit(1).alias("__side"), F.col("edit_id").alias("__k"),
    )
    ko = KeyedOrder(["list_id"], ["hero_id", "__side", "__k"], value_chunk("hero_id", ID_CHUNK), hot_rows)
    merged = keyed_scan(rows.unionByName(inserts), ko, rn="new_pos")
    return merged.select("list_id", "new_pos", "hero_id", "hero_name", "src_pos", "src_edit")


def append_rows(entries: DataFrame, edits: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Each list's ``add`` edits appended after its highest position, in edit order."""
    adds = edits.where(F.col("op") == "add").select("list_id", "edit_id", "hero_id", "hero_name")
    ko = KeyedOrder(["list_id"], ["edit_id"], value_chunk("edit_id", EDIT_CHUNK), hot_rows)
    numbered = keyed_scan(adds, ko, rn="__k")
    last = entries.groupBy("list_id").agg(F.max("pos").alias("__last"))
    appended = numbered.join(last, "list_id", "left").select(
        "list_id", (F.coalesce("__last", F.lit(0)) + F.col("__k")).alias("pos"), "hero_id", "hero_name"
    )
    return entries.select(*ROW_COLUMNS).unionByName(appended)


def update_by_key(entries: DataFrame, edits: DataFrame) -> DataFrame:
    """Rows renamed by ``update`` edits; the latest edit for a row wins, null names too."""
    latest = (
        edits.where(F.col("op") == "update")
        .groupBy("list_id", "hero_id")
        .agg(F.max_by("hero_name", "edit_id").alias("__name"), F.lit(True).alias("__hit"))
    )
    j = entries.join(latest, ["list_id", "hero_id"], "left")
    name = F.when(F.col("__hit"), F.col("__name")).otherwise(F.col("hero_name"))
    return j.select("list_id", "pos", "hero_id", name.alias("hero_name"))


def delete_by_key(entries: DataFrame, edits: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Rows left after ``delete`` edits: d deletions of an id remove its d lowest positions."""
    deletes = (
        edits.where(F.col("op") == "delete").groupBy("list_id", "hero_id").agg(F.count(F.lit(1)).alias("__d"))
    )
    ko = KeyedOrder(["list_id", "hero_id"], ["pos"], value_chunk("pos", EDIT_CHUNK), hot_rows)
    ranked = keyed_scan(entries, ko, rn="__r")
    j = ranked.join(deletes, ["list_id", "hero_id"], "left")
    return j.where(F.col("__d").isNull() | (F.col("__r") > F.col("__d"))).select(*ROW_COLUMNS)


EDITED_SCHEMA = "list_id long, pos long, hero_id int, hero_name string"


def _replay_list(group: pd.DataFrame) -> pd.DataFrame:
    list_id = int(group["list_id"].iloc[0])
    rows = group[group["__kind"] == 0].sort_values("__k")
    ids = rows["hero_id"].tolist()
    names = rows["hero_name"].tolist()
    edits = group[group["__kind"] == 1].sort_values("__k")
    for op, hid, name in zip(edits["op"], edits["hero_id"], edits["hero_name"]):
        if op == "add":
            ids.append(hid)
            names.append(name)
        elif op == "add_ordered":
            at = next((i for i, x in enumerate(ids) if x > hid), len(ids))
            ids.insert(at, hid)
            names.insert(at, name)
        elif op == "update":
            for i, x in enumerate(ids):
                if x == hid:
                    names[i] = name
        elif op == "delete":
            if hid in ids:
                at = ids.index(hid)
                del ids[at]
                del names[at]
    return pd.DataFrame(
        {
            "list_id": pd.Series([list_id] * len(ids), dtype="int64"),
            "pos": pd.Series(range(1, len(ids) + 1), dtype="int64"),
            "hero_id": pd.Series(ids, dtype="int32"),
            "hero_name": pd.Series(names, dtype="object"),
        }
    )


def apply_edits(entries: DataFrame, edits: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Every list after applying its whole edit log in ``edit_id`` order.

    ``add`` appends; ``add_ordered`` inserts before the first row with a greater id (or at
    the end); ``update`` renames every row holding the id; ``delete`` removes the first row
    holding it. Lists only in the log start empty; empty lists give no rows. Returns
    ``list_id, pos, hero_id, hero_name`` with ``pos`` renumbered from 1.
    """
    edited = edits.select("list_id").distinct()
    # Lists without edits only need their positions renumbered, which Spark does directly.
    untouched = entries.join(edited, "list_id", "left_anti")
    ko = KeyedOrder(["list_id"], ["pos"], value_chunk("pos", EDIT_CHUNK), hot_rows)
    renumbered = keyed_scan(untouched, ko, rn="__rn").select(
        "list_id", F.col("__rn").alias("pos"), "hero_id", "hero_name"
    )
    rows = entries.join(edited, "list_id", "left_semi").select(
        "list_id", F.lit(0).alias("__kind"), F.col("pos").alias("__k"), F.lit(None).cast("string").alias("op"),
        "hero_id", "hero_name",
    )
    log = edits.select(
        "list_id", F.lit(1).alias("__kind"), F.col("edit_id").alias("__k"), "op", "hero_id", "hero_name"
    )
    replayed = rows.unionByName(log).groupBy("list_id").applyInPandas(_replay_list, EDITED_SCHEMA)
    return renumbered.unionByName(replayed)
