"""Stateful processors for ``transformWithStateInPandas``.

Spark does not order the rows of a key inside a micro-batch, so every
processor sorts the key's rows of the batch by the arrival counter before
replaying them against its state.  State lives in the state store and is
checkpointed with the query, so a restarted query resumes with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

JUMP_ALERT_SCHEMA = "seq long, sensor_id string, previous double, current double"


def _rows(rows: Iterator[pd.DataFrame]) -> pd.DataFrame:
    frames = list(rows)
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).sort_values("seq", kind="stable")


class JumpAlertProcessor(StatefulProcessor):
    """Keeps the key's last temperature as value state; emits (seq, id,
    previous, current) when consecutive temperatures differ by more than the
    threshold.  With ``seed`` a key without state starts from that value."""

    def __init__(self, threshold: float = 10.0, seed: float | None = None):
        self.threshold = float(threshold)
        self.seed = seed

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", StructType([StructField("v", DoubleType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _rows(rows)
        if pdf.empty:
            return
        prev = self.last.get()[0] if self.last.exists() else self.seed
        out_seq, out_prev, out_cur = [], [], []
        for seq, cur in zip(pdf["seq"].tolist(), pdf["temperature"].tolist()):
            if prev is not None and abs(cur - prev) > self.threshold:
                out_seq.append(seq)
                out_prev.append(prev)
                out_cur.append(cur)
            prev = cur
        self.last.update((float(prev),))
        if out_seq:
            yield pd.DataFrame(
                {"seq": out_seq, "sensor_id": [key[0]] * len(out_seq), "previous": out_prev, "current": out_cur}
            )

    def close(self) -> None:
        pass


SENSOR_DIGEST_SCHEMA = (
    "sensor_id string, output string, at_s long, cnt long, last_temperature double, "
    "recent array<double>, latest_by_day map<string,double>"
)


class SensorDigestProcessor(StatefulProcessor):
    """A user-defined per-key process using every kind of keyed state.

    * value state ``stats``: count and last temperature of the key;
    * list state ``recent``: the last ``n`` temperatures;
    * map state ``by_day``: UTC event day -> last-arrived temperature;
    * an event-time timer ``silence_s`` after the key's latest event time; if
      no newer reading moves it before the watermark passes, it emits a
      ``silence`` row.

    Every batch of input emits one ``digest`` row per key.  Its rows are taken
    piece by piece, as they come, so a busy key's never lie in memory together.
    ``event_timers`` is off for batch runs, where there is no watermark.
    """

    def __init__(self, n: int = 3, silence_s: int = 60, event_timers: bool = True):
        self.n = n
        self.silence_s = silence_s
        self.event_timers = event_timers

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.stats = handle.getValueState(
            "stats",
            StructType([StructField("cnt", LongType()), StructField("last", DoubleType()), StructField("due", LongType())]),
        )
        self.recent = handle.getListState("recent", StructType([StructField("t", DoubleType())]))
        self.by_day = handle.getMapState(
            "by_day", StructType([StructField("day", StringType())]), StructType([StructField("t", DoubleType())])
        )

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        cnt, last, due = self.stats.get() if self.stats.exists() else (0, None, None)
        recent = [r[0] for r in self.recent.get()] if self.recent.exists() else []
        newest = by_day = max_event = None
        for piece in rows:
            if piece.empty:
                continue
            cnt += len(piece)
            latest = int(piece["event_s"].max())
            max_event = latest if max_event is None else max(max_event, latest)
            piece = piece[["seq", "event_s"]].assign(t=piece["temperature"].astype(float))
            newest = pd.concat([newest, piece]).sort_values("seq", kind="stable").tail(max(self.n, 1))
            days = piece.assign(day=piece["event_s"] // 86_400, known=piece["t"].notna())
            by_day = pd.concat([by_day, days]).sort_values(["known", "seq"], kind="stable").drop_duplicates("day", keep="last")
        if newest is None:
            return
        last = float(newest["t"].iloc[-1])
        recent = (recent + newest["t"].tolist())[-self.n:]
        for day, temp in zip(pd.to_datetime(by_day["event_s"], unit="s", utc=True).dt.strftime("%Y-%m-%d"), by_day["t"]):
            self.by_day.updateValue((day,), (float(temp),))
        if self.event_timers:
            new_due = (max_event + self.silence_s) * 1000
            if due is None or new_due > due:
                if due is not None:
                    self.handle.deleteTimer(due)
                self.handle.registerTimer(new_due)
                due = new_due
        self.stats.update((cnt, last, due))
        self.recent.put([(t,) for t in recent])
        yield self._emit(key[0], "digest", max_event, cnt, last, recent)

    def _emit(self, sensor_id, output, at_s, cnt, last, recent) -> pd.DataFrame:
        days = {k[0]: v[0] for k, v in self.by_day.iterator()} if self.by_day.exists() else {}
        return pd.DataFrame(
            {
                "sensor_id": [sensor_id],
                "output": [output],
                "at_s": [at_s],
                "cnt": [cnt],
                "last_temperature": [last],
                "recent": [recent],
                "latest_by_day": [days],
            }
        )

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        cnt, last, _ = self.stats.get()
        self.stats.update((cnt, last, None))
        recent = [r[0] for r in self.recent.get()] if self.recent.exists() else []
        at = expiredTimerInfo.getExpiryTimeInMs() // 1000
        yield self._emit(key[0], "silence", int(at), cnt, last, recent)

    def close(self) -> None:
        pass



ROW_FRAME_SCHEMA = "seq long, sensor_id string, event_s long, cnt long, temp_avg double"


class RowFrameProcessor(StatefulProcessor):
    """Event-time row frames over a stream: each row is emitted once the
    watermark passes its event time, with count and average over it and the
    ``preceding`` rows before it in (event time, seq) order.

    Rows wait in list state; one event-time timer per distinct event second
    releases them; the values of the last emitted rows are kept as the frame
    tail.  Rows at or behind the watermark are dropped by Spark before they
    reach the processor, so a released row's frame never changes.
    """

    def __init__(self, preceding: int = 2):
        self.preceding = preceding

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState(
            "buffer",
            StructType([StructField("seq", LongType()), StructField("event_s", LongType()), StructField("t", DoubleType())]),
        )
        self.tail = handle.getListState("tail", StructType([StructField("t", DoubleType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _rows(rows)
        if pdf.empty:
            return
        for ev in sorted(set(pdf["event_s"].tolist())):
            self.handle.registerTimer(int(ev) * 1000)
        self.buffer.appendList(
            [(int(s), int(e), None if t != t else float(t)) for s, e, t in zip(pdf["seq"], pdf["event_s"], pdf["temperature"])]
        )
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        limit = expiredTimerInfo.getExpiryTimeInMs() // 1000
        held = list(self.buffer.get()) if self.buffer.exists() else []
        ready = sorted((r for r in held if r[1] <= limit), key=lambda r: (r[1], r[0]))
        if not ready:
            return
        rest = [r for r in held if r[1] > limit]
        if rest:
            self.buffer.put(rest)
        else:
            self.buffer.clear()
        tail = [r[0] for r in self.tail.get()] if self.tail.exists() else []
        out = {"seq": [], "sensor_id": [], "event_s": [], "cnt": [], "temp_avg": []}
        for seq, ev, t in ready:
            frame = (tail + [t])[-(self.preceding + 1):]
            good = [x for x in frame if x is not None and x == x]
            out["seq"].append(seq)
            out["sensor_id"].append(key[0])
            out["event_s"].append(ev)
            out["cnt"].append(len(frame))
            out["temp_avg"].append(sum(good) / len(good) if good else None)
            tail = frame[-self.preceding:] if self.preceding else []
        if tail:
            self.tail.put([(x,) for x in tail])
        yield pd.DataFrame(out)

    def close(self) -> None:
        pass


RISING_ALERT_SCHEMA = "sensor_id string, alert_ts timestamp, message string"


class RisingAlertProcessor(StatefulProcessor):
    """Rising-temperature warnings driven by a recorded clock column.

    Timers live in state as due times (microseconds); rows of a micro-batch
    are replayed in order and fire the timers due at or before their clock.
    A Spark event-time timer per due time (the watermark runs on the clock)
    fires the ones that no later row reaches.

    ``mode="per_rise"``: every rise sets a timer at clock + interval and
    remembers it, a non-rise cancels the remembered one, any firing forgets
    it; the previous value starts at 0.0.  ``mode="sustained"``: one warning
    per run of rises, at its first rise's clock + interval, unless a non-rise
    arrives before then; a key's first row is not a rise.
    """

    def __init__(self, interval_s: int = 10, mode: str = "per_rise"):
        self.interval_us = int(interval_s) * 1_000_000
        self.interval_s = int(interval_s)
        self.mode = mode

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState(
            "state",
            StructType([StructField("last", DoubleType()), StructField("remembered", LongType())]),
        )
        self.pending = handle.getListState("pending", StructType([StructField("due", LongType())]))

    def _load(self):
        last, remembered = self.state.get() if self.state.exists() else (None, None)
        if last is None and self.mode == "per_rise":
            last = 0.0
        pending = sorted(r[0] for r in self.pending.get()) if self.pending.exists() else []
        return last, remembered, pending

    def _save(self, last, remembered, pending, before):
        self.state.update((last, remembered))
        if pending:
            self.pending.put([(d,) for d in pending])
        else:
            self.pending.clear()
        for d in set(before) - set(pending):
            self.handle.deleteTimer(-(-d // 1000))
        for d in set(pending) - set(before):
            self.handle.registerTimer(-(-d // 1000))

    def _emit(self, key, fired):
        return pd.DataFrame(
            {
                "sensor_id": [key] * len(fired),
                "alert_ts": pd.to_datetime(pd.Series(fired, dtype="int64"), unit="us", utc=True),
                "message": [f"传感器{key}温度连续{self.interval_s}秒上升"] * len(fired),
            }
        )

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _rows(rows)
        if pdf.empty:
            return
        last, remembered, pending = self._load()
        before = list(pending)
        fired: list[int] = []
        for t, temp in zip(pdf["clock_us"].tolist(), pdf["temperature"].tolist()):
            while pending and pending[0] <= t:
                fired.append(pending.pop(0))
                # a firing forgets the remembered timer; a sustained run stays open, alerted
                remembered = None if self.mode == "per_rise" else -1
            rise = last is not None and temp > last
            if self.mode == "per_rise":
                if rise:
                    d = t + self.interval_us
                    if d not in pending:
                        pending.append(d)
                        pending.sort()
                    remembered = d
                elif remembered is not None:
                    if remembered in pending:
                        pending.remove(remembered)
                    remembered = None
            elif rise:
                if remembered is None:
                    remembered = t + self.interval_us
                    pending = [remembered]
            else:
                pending = []
                remembered = None
            last = temp
        self._save(last, remembered, pending, before)
        if fired:
            yield self._emit(key[0], fired)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last, remembered, pending = self._load()
        before = list(pending)
        now_us = timerValues.getCurrentWatermarkInMs() * 1000
        fired = [d for d in pending if d <= now_us]
        if not fired:
            return
        pending = [d for d in pending if d > now_us]
        if self.mode == "per_rise":
            remembered = None
        else:
            remembered = -1
        self._save(last, remembered, pending, before)
        yield self._emit(key[0], fired)

    def close(self) -> None:
        pass
