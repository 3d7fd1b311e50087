"""Property: the chunked keyed scan equals a plain per-key computation for any chunking."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from thermoflow.operators.keyed_order import KeyedOrder, Running, keyed_scan, value_chunk

temps = st.one_of(st.none(), st.just(math.nan), st.floats(-50, 50, allow_nan=False).map(lambda x: round(x, 1)))
rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c", ""]), temps), min_size=1, max_size=60)


def expected(data, depth):
    by_key = {}
    for seq, (key, t) in enumerate(data):
        by_key.setdefault(key, []).append((seq, t))
    out = {}
    for key, items in by_key.items():
        total, low, seen = None, None, []
        for rn, (seq, t) in enumerate(items, 1):
            lags = tuple(items[rn - 1 - k][1] if rn - 1 - k >= 0 else None for k in range(1, depth + 1))
            if t is not None:
                total = t if total is None else total + t
                low = t if low is None else (low if (math.isnan(t) or (not math.isnan(low) and low <= t)) else t)
            seen.append(t)
            out[seq] = (key, rn, lags, total, low)
    return out


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, width=st.integers(1, 7), hot=st.integers(1, 5), depth=st.integers(1, 3))
def test_chunked_scan_equals_plain(spark, data, width, hot, depth):
    df = spark.createDataFrame([(k, t, s) for s, (k, t) in enumerate(data)], "id string, temperature double, seq long")
    ko = KeyedOrder(["id"], ["seq"], value_chunk("seq", width), hot)
    got = keyed_scan(
        df, ko, lag_cols=["temperature"], depth=depth,
        running=[Running("total", "sum", F.col("temperature")), Running("low", "min", F.col("temperature"))],
    ).collect()
    want = expected(data, depth)
    assert len(got) == len(want)
    for r in got:
        lags = tuple(r[f"temperature__lag{k}"] for k in range(1, depth + 1))
        assert same((r.id, r.rn, lags, r.total, r.low), want[r.seq]), (r, want[r.seq])
