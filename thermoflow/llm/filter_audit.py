"""How quality filters act together: what each removes at its place in every order, and its fair share.

A document's failures are one bit mask, so a table of documents comes down to at most 32
counts a part. A set of filters (a coalition) removes every document whose mask meets it;
tabulating all coalitions answers every order at once, since a step removes what its filters
so far remove less what they removed before it. The fair (Shapley) shares come from the
same table: they are the least-squares fit of additive shares to the coalitions, weighted by
the Shapley kernel and bound to add up to what all filters remove together, solved exactly in
rational numbers.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
SPACE = r"[\x20\x09-\x0D]+"
AUDIT_COLUMNS = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
                 "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column, few_words: int = 100, distinct_percent: int = 80, capitals_percent: int = 10) -> Column:
    """Bit mask of the filters that look at one text: A (1) too few words, B (2) too few distinct words,
    C (4) too many of A-Z, D (8) any of ``#$%&*|``. An empty text fails A only."""
    words = F.array_remove(F.split(text, SPACE), "")
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    fails = [
        F.size(words) < few_words,
        100 * F.size(F.array_distinct(words)) < distinct_percent * F.size(words),
        100 * capitals > capitals_percent * F.char_length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    return sum((f.cast("int") * 2**i for i, f in enumerate(fails)), F.lit(0))


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part (``lang``; null: empty) and failure mask: ``n``, ``good`` and ``toxic`` of them.

    Null texts count as empty. Filter E (16) fails texts that a smaller ``doc_id`` has too, in
    any part; a row without id comes after all others, and rows that share the smallest id
    all pass. A document is good or toxic if any of its labels says so. Copies are counted
    per task before they meet, so a text with very many copies is no burden.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
        text_failures(text).alias("failed"))
    told = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    alike = ["digest", "part", "failed", "good", "toxic"]
    by_id = rows.join(told, "doc_id", "left").groupBy("doc_id", *alike).agg(F.count("*").alias("n"))
    place = F.struct(F.isnull("doc_id").alias("none"), "doc_id")
    groups = by_id.groupBy(*alike).agg(F.sum("n").alias("n"), F.min(F.struct(place.alias("place"), "n")).alias("first"))
    lowest = groups.groupBy("digest").agg(F.min("first.place").alias("lowest"))
    passed = F.when(F.col("first.place") == F.col("lowest"), F.col("first.n")).otherwise(0)
    split = F.array(F.struct("failed", passed.alias("n")), F.struct((F.col("failed") + 16).alias("failed"), (F.col("n") - passed).alias("n")))
    told_apart = groups.join(lowest, "digest").select("part", "good", "toxic", F.explode(split).alias("s"))
    n = F.col("s.n")
    return told_apart.where(n > 0).groupBy("part", F.col("s.failed").alias("failed")).agg(
        F.sum(n).alias("n"), F.coalesce(F.sum(n * F.col("good")), F.lit(0)).alias("good"),
        F.coalesce(F.sum(n * F.col("toxic")), F.lit(0)).alias("toxic"))


def coalition_removals(counts: dict[int, int], filters: int) -> list[int]:
    """How many documents each set of filters removes, by the set's bit mask."""
    return [sum(n for failed, n in counts.items() if failed & chosen) for chosen in range(2**filters)]


def solve(rows: list[list[Fraction]]) -> list[Fraction]:
    """The exact solution of a regular linear system, each row ending with its right-hand side."""
    rows = [list(r) for r in rows]
    for i in range(len(rows)):
        pivot = next(k for k in range(i, len(rows)) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for k, other in enumerate(rows):
            if k != i and other[i]:
                rows[k] = [x - other[i] * y for x, y in zip(other, rows[i], strict=True)]
    return [r[-1] for r in rows]


def shapley_shares(removals: list[int], filters: int) -> list[Fraction]:
    """Each filter's Shapley value of the removals, from kernel-weighted least squares whose shares add up to the whole."""
    if filters == 1:
        return [Fraction(removals[1])]
    everyone = 2**filters - 1
    weight = {s: Fraction(filters - 1, comb(filters, s) * s * (filters - s)) for s in range(1, filters)}
    coalitions = [(c, weight[c.bit_count()]) for c in range(1, everyone)]
    system = []
    for i in range(filters):
        mine = [(c, w) for c, w in coalitions if c >> i & 1]
        system.append([sum((w for c, w in mine if c >> j & 1), Fraction(0)) for j in range(filters)]
                      + [Fraction(1), sum(w * removals[c] for c, w in mine)])
    system.append([Fraction(1)] * filters + [Fraction(0), Fraction(removals[everyone])])
    return solve(system)[:filters]


def audit_part(part: str, counts: pd.DataFrame, names: str = FILTERS) -> pd.DataFrame:
    """Every step of every order of the filters over one part's failure counts."""
    size = len(names)
    removed, good, toxic = (coalition_removals(dict(zip(counts["failed"], counts[c].astype(int), strict=True)), size)
                            for c in ("n", "good", "toxic"))
    total, everyone = int(counts["n"].sum()), 2**size - 1
    shares = [int(factorial(size) * s) for s in shapley_shares(removed, size)]
    rows = []
    for order in permutations(range(size)):
        before = 0
        for step, i in enumerate(order, 1):
            now = before | 1 << i
            gone = removed[now] - removed[before]
            rows.append((part, "".join(names[k] for k in order), step, total - removed[now], gone, removed[1 << i] - gone,
                         removed[everyone] - removed[everyone ^ 1 << i], good[now] - good[before], toxic[now] - toxic[before], shares[i]))
            before = now
    return pd.DataFrame(rows, columns=[c.split()[0] for c in AUDIT_COLUMNS.split(", ")])


def audit_filters(counts: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from the table of :func:`failure_counts`.

    ``kept`` after the step, ``removed`` by it, ``redundant`` (fails its filter, removed earlier),
    ``unique_fails`` (fails its filter only), ``good_lost`` and ``toxic_lost`` (removed here), and
    ``shapley``: what the step's filter removes, summed over all orders. An empty table has no part.
    """
    return counts.groupBy("part").applyInPandas(lambda key, rows: audit_part(key[0], rows), AUDIT_COLUMNS)
