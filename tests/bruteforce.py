"""Plain-Python statements of the jobs that have no SQL form, written row by row as the
behaviour is defined, used to check the Spark jobs on small tables."""

from __future__ import annotations

import datetime
import math
import re
from collections import OrderedDict, defaultdict
from decimal import Decimal

import duckdb

EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)


def micros(ts: datetime.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=datetime.timezone.utc)
    d = ts - EPOCH
    return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds


def from_micros(us: int) -> datetime.datetime:
    return EPOCH + datetime.timedelta(microseconds=us)


def load(folder: str, table: str) -> list[dict]:
    con = duckdb.connect()
    res = con.execute(f"SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    cols = [d[0] for d in res.description]
    return [dict(zip(cols, r)) for r in res.fetchall()]


# Parsing -------------------------------------------------------------------------------

LONG = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
SPECIAL = {"NaN": math.nan, "+NaN": math.nan, "-NaN": math.nan, "Infinity": math.inf, "+Infinity": math.inf,
           "-Infinity": -math.inf}


def java_trim(s: str) -> str:
    a, b = 0, len(s)
    while a < b and ord(s[a]) <= 0x20:
        a += 1
    while b > a and ord(s[b - 1]) <= 0x20:
        b -= 1
    return s[a:b]


def to_long(s: str):
    if LONG.fullmatch(s):
        v = int(s)
        if -(2**63) <= v < 2**63:
            return v
    return None


def to_double(s: str):
    if s in SPECIAL:
        return SPECIAL[s]
    if DECIMAL.fullmatch(s):
        return float(s)
    return None


def java_split(s: str) -> list[str]:
    parts = s.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def decode(value):
    if value is None:
        return None
    try:
        return bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None


def parse_line(value, trimmed: bool = False):
    """(id, epoch, temperature) or None."""
    text = decode(value)
    if text is None:
        return None
    f = java_split(text)
    if len(f) < 3:
        return None
    if trimmed:
        f = [java_trim(x) for x in f[:3]]
    epoch = to_long(f[1])
    temp = to_double(java_trim(f[2]))
    if epoch is None or temp is None:
        return None
    return f[0], epoch, temp


def parse_csv_record(value):
    """Three-field CSV record with optional double-quoted fields, or None."""
    text = decode(value)
    if text is None:
        return None
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(text[j])
                j += 1
            if j < n and (j + 1 == n or text[j + 1] == ","):
                fields.append("".join(buf))
                i = j + 1
            else:
                k = text.find(",", i)
                k = n if k < 0 else k
                fields.append(text[i:k])
                i = k
        else:
            k = text.find(",", i)
            k = n if k < 0 else k
            fields.append(text[i:k])
            i = k
        if i >= n:
            break
        i += 1
        if i == n:
            fields.append("")
            break
    if len(fields) != 3:
        return None
    epoch, temp = to_long(fields[1]), to_double(fields[2])
    if epoch is None or temp is None:
        return None
    return fields[0], epoch, temp


def java_double(x: float) -> str:
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    d = Decimal(repr(x))
    sign, digits, exp = d.as_tuple()
    digits = "".join(map(str, digits)).rstrip("0") or "0"
    point = len(d.as_tuple().digits) + exp
    s = "-" if sign else ""
    if 1e-3 <= abs(x) < 1e7:
        if point <= 0:
            return s + "0." + "0" * (-point) + digits
        whole = digits[:point].ljust(point, "0")
        frac = digits[point:] or "0"
        return s + whole + "." + frac
    return s + digits[0] + "." + (digits[1:] or "0") + "E" + str(point - 1)


def parsed_messages(messages: list[dict], trimmed: bool = False) -> list[dict]:
    out = []
    for m in messages:
        p = parse_line(m["value"], trimmed)
        if p:
            out.append({**m, "id": p[0], "epoch_s": p[1], "temperature": p[2]})
    return out


def arrival_key(m: dict):
    return (micros(m["timestamp"]), m["partition"], m["offset"])


# Sequential jobs -----------------------------------------------------------------------

def rise_alerts(rows: list[tuple], interval_us: int, horizon_us: int) -> list[tuple]:
    """rows: (id, order_key, arrival_us, temperature) with non-null temperature."""
    by_id = defaultdict(list)
    for r in rows:
        by_id[r[0]].append(r)
    out = []
    for key, rs in by_id.items():
        rs.sort(key=lambda r: r[1])
        last, timer = 0.0, None
        for _, _, a, x in rs:
            if timer is not None and timer <= a:
                out.append((key, timer))
                timer = None
            if x > last and timer is None:
                timer = a + interval_us
            elif x < last and timer is not None:
                timer = None
            last = x
        if timer is not None and timer <= horizon_us:
            out.append((key, timer))
    return out


def lru(log: list[dict], capacity: int) -> list[tuple]:
    by_cache = defaultdict(list)
    for r in log:
        by_cache[r["cache_id"]].append(r)
    out = []
    for cid, rs in by_cache.items():
        cache = OrderedDict()
        for r in sorted(rs, key=lambda r: r["seq"]):
            k = r["cache_key"]
            if r["op"] == "put":
                cache.pop(k, None)
                cache[k] = r["cache_value"]
                if len(cache) > capacity:
                    cache.popitem(last=False)
            elif k in cache:
                cache.move_to_end(k)
        for rank, (k, v) in enumerate(reversed(cache.items()), 1):
            out.append((cid, k, v, rank))
    return out


def roster_edits(entries: list[dict], edits: list[dict]) -> list[tuple]:
    lists = defaultdict(list)
    for e in sorted(entries, key=lambda e: (e["list_id"], e["pos"])):
        lists[e["list_id"]].append([e["hero_id"], e["hero_name"]])
    for ed in sorted(edits, key=lambda e: e["edit_id"]):
        rows = lists[ed["list_id"]]
        h = ed["hero_id"]
        if ed["op"] == "add":
            rows.append([h, ed["hero_name"]])
        elif ed["op"] == "add_ordered":
            at = next((i for i, r in enumerate(rows) if r[0] > h), len(rows))
            rows.insert(at, [h, ed["hero_name"]])
        elif ed["op"] == "update":
            for r in rows:
                if r[0] == h:
                    r[1] = ed["hero_name"]
        elif ed["op"] == "delete":
            for i, r in enumerate(rows):
                if r[0] == h:
                    del rows[i]
                    break
    return [(lid, i, r[0], r[1]) for lid, rows in lists.items() for i, r in enumerate(rows, 1)]


def window_firings(readings: list[dict], delay: int, size: int, lateness: int) -> list[tuple]:
    """readings in arrival order with id, epoch_s, temperature: every firing as
    (id, start_us, end_us, firing, out_epoch, max_temp)."""
    windows: dict = {}
    fired: dict = {}
    out = []
    high = None

    def fire(k):
        w = windows[k]
        fired[k] = fired.get(k, 0) + 1
        temps = w["temps"]
        mx = math.nan if any(math.isnan(t) for t in temps) else max(temps)
        out_epoch = w["last"] if w["n"] == 1 else w["last"] + 1
        out.append((k[0], k[1] * 1_000_000, (k[1] + size) * 1_000_000, fired[k], out_epoch, mx))

    for r in readings:
        wm = None if high is None else high - delay
        e = r["epoch_s"]
        start = e - e % size
        end = start + size
        k = (r["id"], start)
        if wm is not None:
            for kk in sorted(windows):
                if kk not in fired and kk[1] + size <= wm:
                    fire(kk)
        if wm is None or wm < end:
            w = windows.setdefault(k, {"temps": [], "n": 0, "last": None})
            w["temps"].append(r["temperature"])
            w["n"] += 1
            w["last"] = e
        elif wm < end + lateness:
            w = windows.setdefault(k, {"temps": [], "n": 0, "last": None})
            w["temps"].append(r["temperature"])
            w["n"] += 1
            w["last"] = e
            fire(k)
        high = e if high is None else max(high, e)
    for kk in sorted(windows):
        if kk not in fired:
            fire(kk)
    return out
