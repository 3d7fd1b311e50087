"""Keyed stateful processors for ``transformWithStateInPandas``.

Rows of a key reach ``handleInputRows`` unordered within a micro-batch, so each handler
sorts the key's batch by arrival order before folding it into the state. State lives in
the RocksDB state store and survives restarts through the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from thermoflow.functions.shipping import ship_by_value

ship_by_value(__name__)


def _batch(rows: Iterator[pd.DataFrame], order: str = "seq") -> pd.DataFrame:
    frames = list(rows)
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).sort_values(order, kind="stable")


class NumberReadings(StatefulProcessor):
    """One output per reading: its 1-based position among its key's arrivals.

    Output schema: ``id string, n long, seq long``; state: the count so far.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "n long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _batch(rows)
        if batch.empty:
            return
        start = self.count.get()[0] if self.count.exists() else 0
        n = pd.Series(range(start + 1, start + 1 + len(batch)), dtype="int64")
        self.count.update((start + len(batch),))
        yield pd.DataFrame({"id": key[0], "n": n, "seq": batch["seq"].astype("int64").to_numpy()})

    def close(self) -> None:
        pass


class LastTemperatures(StatefulProcessor):
    """Keeps the temperatures of each key's last ``size`` arrivals as list state.

    Input needs ``seq``, ``temperature`` and ``temp_null`` (pandas carries a missing
    temperature as NaN, so the flag tells them apart); emits the key's current list after
    every batch that touched it: ``id string, last_temps array<double>, missing
    array<boolean>, last_seq long``.
    """

    def __init__(self, size: int = 5):
        self.size = size

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.temps = handle.getListState("temps", "seq long, temperature double, missing boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _batch(rows)
        if batch.empty:
            return
        held = [tuple(x) for x in self.temps.get()] if self.temps.exists() else []
        held += [(int(s), 0.0 if m else float(t), bool(m))
                 for s, t, m in zip(batch["seq"], batch["temperature"], batch["temp_null"])]
        held = held[-self.size:]
        self.temps.put(held)
        yield pd.DataFrame({"id": [key[0]], "last_temps": [[t for _, t, _ in held]],
                            "missing": [[m for _, _, m in held]], "last_seq": [held[-1][0]]})

    def close(self) -> None:
        pass


class JumpAlerts(StatefulProcessor):
    """Alerts when a reading differs from the key's previous one by more than a threshold.

    Output: the columns ``keep`` of the reading, then ``id string, prev_temp double, temp double``;
    state: last temperature. Missing temperatures must be left out before; NaN counts as a
    reading that never alerts. ``order`` is the column that orders arrivals.
    """

    def __init__(self, threshold: float = 10.0, order: str = "seq", keep: tuple[str, ...] = ("seq",)):
        self.threshold, self.order, self.keep = threshold, order, list(keep)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "temperature double")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _batch(rows, self.order)
        if batch.empty:
            return
        temps = batch["temperature"].astype("float64")
        before = temps.shift(1)
        known = pd.Series(True, index=batch.index)
        if self.last.exists():
            before.iloc[0] = self.last.get()[0]
        else:
            known.iloc[0] = False
        self.last.update((float(temps.iloc[-1]),))
        jumped = known & ((temps - before).abs() > self.threshold)
        if jumped.any():
            yield batch.loc[jumped, self.keep].assign(id=key[0], prev_temp=before[jumped], temp=temps[jumped])

    def close(self) -> None:
        pass


def _ms_ceiling(micros: int) -> int:
    return -((-micros) // 1000)


class RiseAlerts(StatefulProcessor):
    """Timer alert when a key's temperature rose and then saw no fall for ``interval_s``.

    Input columns: ``seq``, ``temperature`` (non-null) and ``arrival_us`` (arrival time in
    microseconds), with the arrival stamp as the stream's event time. State holds the last
    temperature and the pending due time; an event-time timer fires the alert when the
    watermark passes the due time with no further reading of the key. A reading at or
    after the due time fires it first, before that reading is looked at.
    Output: ``id string, fired_at timestamp, message string``.
    """

    def __init__(self, interval_s: int = 10, initial: float = 0.0):
        self.interval = interval_s * 1_000_000
        self.initial = initial

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("rise", "last double, due long")

    def _alerts(self, key, dues: list[int]) -> pd.DataFrame:
        return pd.DataFrame(
            {
                "id": [key[0]] * len(dues),
                "fired_at": pd.to_datetime(pd.Series(dues, dtype="int64"), unit="us", utc=True),
                "message": [f"sensor {key[0]}: temperature kept rising for {self.interval // 1_000_000} s"] * len(dues),
            }
        )

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _batch(rows)
        if batch.empty:
            return
        last, due = self.state.get() if self.state.exists() else (self.initial, None)
        fired = []
        for a, x in zip(batch["arrival_us"].astype("int64"), batch["temperature"].astype("float64")):
            a = int(a)
            if due is not None and due <= a:
                fired.append(due)
                self.handle.deleteTimer(_ms_ceiling(due))
                due = None
            if x > last and due is None:
                due = a + self.interval
                self.handle.registerTimer(_ms_ceiling(due))
            elif x < last and due is not None:
                self.handle.deleteTimer(_ms_ceiling(due))
                due = None
            last = float(x)
        self.state.update((last, due))
        if fired:
            yield self._alerts(key, fired)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if not self.state.exists():
            return
        last, due = self.state.get()
        if due is not None and _ms_ceiling(due) == expiredTimerInfo.getExpiryTimeInMs():
            self.state.update((last, None))
            yield self._alerts(key, [due])

    def close(self) -> None:
        pass


class TimerFlush(StatefulProcessor):
    """Per key, count readings and flush the count when an event-time timer fires
    ``timeout_s`` after the key's latest event time.

    Input columns: ``seq`` and ``epoch_s``. A timer already passed by the watermark when
    a batch's readings arrive is flushed before they are counted. Output: ``id string,
    flush_no long, cnt long, last_epoch long``.
    """

    def __init__(self, timeout_s: int = 60):
        self.timeout = timeout_s

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("flush", "cnt long, latest long, flushes long")

    def _flush(self, key, cnt: int, latest: int, flushes: int) -> pd.DataFrame:
        return pd.DataFrame({"id": [key[0]], "flush_no": [flushes + 1], "cnt": [cnt], "last_epoch": [latest]})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _batch(rows)
        if batch.empty:
            return
        cnt, latest, flushes = self.state.get() if self.state.exists() else (0, None, 0)
        wm_s = timerValues.getCurrentWatermarkInMs() / 1000
        if cnt and latest + self.timeout <= wm_s:
            yield self._flush(key, cnt, latest, flushes)
            self.handle.deleteTimer((latest + self.timeout) * 1000)
            cnt, latest, flushes = 0, None, flushes + 1
        old_due = None if latest is None else (latest + self.timeout) * 1000
        for e in batch["epoch_s"].astype("int64"):
            latest = int(e) if cnt == 0 else max(latest, int(e))
            cnt += 1
        due = (latest + self.timeout) * 1000
        if old_due is not None and old_due != due:
            self.handle.deleteTimer(old_due)
        if old_due != due:
            self.handle.registerTimer(due)
        self.state.update((cnt, latest, flushes))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if not self.state.exists():
            return
        cnt, latest, flushes = self.state.get()
        if cnt and (latest + self.timeout) * 1000 == expiredTimerInfo.getExpiryTimeInMs():
            self.state.update((0, None, flushes + 1))
            yield self._flush(key, cnt, latest, flushes)

    def close(self) -> None:
        pass


FIRING_COLUMNS = ["id", "window_start_s", "firing", "cnt", "n", "sum_temp", "max_temp", "out_epoch", "tag", "arrival"]


class LateWindows(StatefulProcessor):
    """Tumbling windows per key with allowed lateness and refiring on late readings.

    Input columns: ``arrival``, ``epoch_s``, ``wm`` (the watermark before the arrival),
    ``temperature``, ``temp_null`` (the temperature was missing). Per window the map state holds
    the rows added so far (count, non-null count, sum, maximum, last event time) and how often it fired.
    With ``end`` the window end: ``wm < end`` adds the reading, and the window fires once a watermark
    reaches ``end``; ``end <= wm < end + lateness`` adds it and fires again at once; otherwise the
    reading is emitted with tag ``too_late`` and added nowhere. A window is forgotten once the
    watermark passes ``end + lateness``. What a firing holds depends on the readings' own watermarks
    only; timers on Spark's watermark let windows of quiet keys fire.
    Output rows (``tag`` ``fired`` or ``too_late``): see ``FIRING_COLUMNS``.
    """

    def __init__(self, size_s: int = 10, lateness_s: int = 60):
        self.size = size_s
        self.lateness = lateness_s

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.windows = handle.getMapState(
            "windows", "start long",
            "cnt long, n long, total double, has_total boolean, top double, last long, fired long",
        )

    def _row(self, key, start, w):
        cnt, n, total, has_total, top, last, fired = w
        return [key[0], start, fired, cnt, n, total if has_total else None, top, last if cnt == 1 else last + 1, "fired", None]

    def _emit(self, rows):
        frame = pd.DataFrame(rows, columns=FIRING_COLUMNS)
        for c in ("window_start_s", "firing", "cnt", "n", "out_epoch", "arrival"):
            frame[c] = frame[c].astype("Int64")
        return frame

    def _advance(self, key, held: dict, wm: int, out: list) -> int:
        """Fire and forget what a watermark has passed; returns the next watermark at which something is due."""
        due = 2**62
        for start, w in list(held.items()):
            end = start + self.size
            if not w[6] and wm >= end:
                held[start] = w = (*w[:6], 1)
                out.append(self._row(key, start, w))
            if wm >= end + self.lateness:
                del held[start]
            else:
                due = min(due, end + self.lateness if w[6] else end)
        return due

    def _keep(self, before: dict, held: dict) -> None:
        for start in before.keys() - held.keys():
            self.windows.removeKey((start,))
        for start, w in held.items():
            if before.get(start) != w:
                self.windows.updateValue((start,), w)
            if start not in before:
                self.handle.registerTimer((start + self.size) * 1000 - 1)
                self.handle.registerTimer((start + self.size + self.lateness) * 1000 - 1)

    def _held(self) -> dict:
        return {start: tuple(w) for (start,), w in self.windows.iterator()} if self.windows.exists() else {}

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _batch(rows, "arrival")
        batch = batch[batch["arrival"] >= 0] if len(batch) else batch
        if batch.empty:
            return
        before = self._held()
        held, out, due = dict(before), [], -(2**62)
        columns = (batch[c].tolist() for c in ("arrival", "epoch_s", "wm", "temperature", "temp_null"))
        for arrival, e, wm, t, missing in zip(*columns):
            if wm >= due:
                due = self._advance(key, held, wm, out)
            start = e - e % self.size
            end = start + self.size
            if wm >= end + self.lateness:
                out.append([key[0], start, None, None, None, None, None, e, "too_late", arrival])
                continue
            cnt, n, total, has_total, top, last, fired = held.get(start, (0, 0, 0.0, False, None, e, 0))
            cnt, last = cnt + 1, e
            if not missing:
                n, total, has_total = n + 1, total + t, True
                top = t if top is None or t != t or (top == top and t > top) else top
            fired += wm >= end
            held[start] = w = (cnt, n, total, has_total, top, last, fired)
            due = min(due, end + self.lateness if fired else end)
            if wm >= end:
                out.append(self._row(key, start, w))
        self._keep(before, held)
        if out:
            yield self._emit(out)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        before, out = self._held(), []
        held = dict(before)
        self._advance(key, held, (expiredTimerInfo.getExpiryTimeInMs() + 1) // 1000, out)
        self._keep(before, held)
        if out:
            yield self._emit(out)

    def close(self) -> None:
        pass


class MovingFrames(StatefulProcessor):
    """Each row once, in event-time order, with the count and mean of it and up to ``preceding`` rows before it.

    Input columns as for :class:`LateWindows`. A row behind its own watermark is dropped. The
    others wait until the watermark reaches them, when no earlier row can come any more. State: the
    waiting rows, the temperatures of the last ``preceding`` rows given out, and how many there were.
    Output: ``id string, rn long, arrival long, epoch_s long, cnt long, avg_temp double, n long`` with ``n``
    the temperatures in the frame (``avg_temp`` means nothing where it is 0).
    """

    def __init__(self, preceding: int = 2):
        self.preceding = preceding

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.count = handle.getValueState("count", "n long")
        self.tail = handle.getListState("tail", "temperature double, missing boolean")
        self.waiting = handle.getListState("waiting", "epoch_s long, arrival long, temperature double, missing boolean")

    def _release(self, key, held: list[tuple], watermark: int) -> Iterator[pd.DataFrame]:
        held.sort(key=lambda r: r[:2])
        ready = [r for r in held if r[0] <= watermark]
        if len(ready) < len(held):
            self.waiting.put(held[len(ready):])
            self.handle.registerTimer(held[len(ready)][0] * 1000)
        else:
            self.waiting.clear()
        if not ready:
            return
        done = self.count.get()[0] if self.count.exists() else 0
        frame = [tuple(r) for r in self.tail.get()] if self.tail.exists() else []
        out = []
        for rn, (epoch, arrival, t, missing) in enumerate(ready, done + 1):
            frame = [*frame[-self.preceding :], (t, missing)] if self.preceding else [(t, missing)]
            temps = [v for v, m in frame if not m]
            out.append((key[0], rn, arrival, epoch, len(frame), sum(temps) / max(1, len(temps)), len(temps)))
        self.count.update((done + len(ready),))
        if self.preceding:
            self.tail.put(frame[-self.preceding :])
        yield pd.DataFrame(out, columns=["id", "rn", "arrival", "epoch_s", "cnt", "avg_temp", "n"])

    def _held(self) -> list[tuple]:
        return [tuple(r) for r in self.waiting.get()] if self.waiting.exists() else []

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _batch(rows, "arrival")
        batch = batch[batch["arrival"] >= 0] if len(batch) else batch
        if batch.empty:
            return
        kept = batch[batch["epoch_s"] >= batch["wm"]]
        new = zip(*(kept[c].tolist() for c in ("epoch_s", "arrival", "temperature", "temp_null")))
        yield from self._release(key, self._held() + list(new), int(batch["wm"].iloc[-1]))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._release(key, self._held(), timerValues.getCurrentWatermarkInMs() // 1000)

    def close(self) -> None:
        pass


class CountWindows(StatefulProcessor):
    """Every ``slide`` arrivals of a key, the sum over its last ``size`` arrivals.

    Input: ``seq``, ``temperature``, ``temp_null``. State: how many arrivals there were, and a ring of
    the last ``size`` of them. Output: ``id string, row_no long, cnt long, first_seq long, last_seq
    long, sum_temp double, n long`` with ``n`` the temperatures in the window.
    """

    def __init__(self, size: int, slide: int):
        self.size, self.slide = size, slide

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "n long")
        self.ring = handle.getListState("ring", "seq long, temperature double, missing boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _batch(rows)
        if batch.empty:
            return
        done = self.count.get()[0] if self.count.exists() else 0
        held = [tuple(r) for r in self.ring.get()] if self.ring.exists() else []
        first = done - len(held)
        held += zip(*(batch[c].tolist() for c in ("seq", "temperature", "temp_null")))
        total, out = done + len(batch), []
        for row_no in range((done // self.slide + 1) * self.slide, total + 1, self.slide):
            window = held[max(0, row_no - self.size - first) : row_no - first]
            temps = [t for _, t, missing in window if not missing]
            out.append((key[0], row_no, len(window), window[0][0], window[-1][0], float(sum(temps)), len(temps)))
        self.count.update((total,))
        self.ring.put(held[-self.size :])
        if out:
            yield pd.DataFrame(out, columns=["id", "row_no", "cnt", "first_seq", "last_seq", "sum_temp", "n"])

    def close(self) -> None:
        pass


class StatusChanges(StatefulProcessor):
    """Retract changelog of each key's current status.

    Input: ``seq``, ``status``. A key's first status is added; another one later retracts the old and
    adds the new; the same one says nothing. State: the last status given out.
    Output: ``seq long, is_add boolean, id string, status string``.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "status string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _batch(rows)
        if batch.empty:
            return
        last = before = self.last.get()[0] if self.last.exists() else None
        changed = batch[batch["status"] != batch["status"].shift(1, fill_value=last)]
        out = []
        for seq, status in zip(changed["seq"].tolist(), changed["status"].tolist()):
            if last is not None:
                out.append((seq, False, key[0], last))
            out.append((seq, True, key[0], status))
            last = status
        if last != before:
            self.last.update((last,))
        if out:
            yield pd.DataFrame(out, columns=["seq", "is_add", "id", "status"])

    def close(self) -> None:
        pass
