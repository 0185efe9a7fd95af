"""The per-sensor digest on made-up readings, without a stream."""

import gc
import weakref

import pandas as pd

from keyedflow.streaming.processors import SensorDigestProcessor


class Remembered:
    """A value, list or map state that lies in memory."""

    def __init__(self):
        self.held = {}

    def exists(self):
        return bool(self.held)

    def updateValue(self, key, value):
        self.held[key] = value

    def iterator(self):
        return iter(self.held.items())

    def update(self, held):
        self.held = held

    get, put = (lambda self: self.held), update


def test_a_busy_sensor_is_read_piece_by_piece():
    rows = pd.DataFrame({"seq": [i * 37 % 101 for i in range(100)], "event_s": [i * 9_001 for i in range(100)], "temperature": [i * 7 % 40 / 2 for i in range(100)]})
    pieces, most = [], 0

    def arriving():
        nonlocal most
        for start in range(0, 100, 10):
            piece = rows[start : start + 10].copy()
            pieces.append(weakref.ref(piece))
            yield piece
            del piece
            gc.collect()
            most = max(most, sum(p() is not None for p in pieces))

    digest = SensorDigestProcessor(event_timers=False)
    digest.stats, digest.recent, digest.by_day = Remembered(), Remembered(), Remembered()
    (found,) = digest.handleInputRows(("s1",), arriving(), None)
    ordered = rows.sort_values("seq")
    days = pd.to_datetime(ordered["event_s"], unit="s").dt.strftime("%Y-%m-%d")
    assert found["latest_by_day"][0] == ordered["temperature"].groupby(days).last().to_dict()
    assert found["recent"][0] == ordered["temperature"].tolist()[-3:] and found["cnt"][0] == 100 and found["at_s"][0] == 99 * 9_001
    assert most <= 1
