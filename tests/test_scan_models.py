"""Blocked keyed scans against row-by-row Python models on random inputs.

The inputs are made up for the test: few keys (one of them hot), repeated
values, ties in event time and clock, and block sizes of a few rows so that
every scan crosses many blocks.
"""

import random
from collections import defaultdict

import pytest

from keyedflow.operators import changelog, rolling

SEEDS = [1, 2, 3]


def make_rows(seed, n=160):
    rnd = random.Random(seed)
    keys = ["hot"] * 6 + ["a", "b", "c"]
    rows, clock = [], 1000
    for seq in range(1, n + 1):
        clock += rnd.choice([0, 1, 2, 3, 5, 8, 13, 30])
        ev = clock + rnd.choice([-40, -5, -1, 0, 0, 0, 2])
        temp = float(rnd.choice([10, 11, 12, 12, 15, 25, 30, 31, -3]))
        rows.append((seq, rnd.choice(keys), ev, temp, clock))
    return rows


def per_key(rows, sort_key=lambda r: r[0]):
    g = defaultdict(list)
    for r in rows:
        g[r[1]].append(r)
    return {k: sorted(v, key=sort_key) for k, v in g.items()}


@pytest.fixture(scope="module", params=SEEDS)
def case(request, make_readings):
    rows = make_rows(request.param)
    return rows, make_readings(rows)


def test_previous_history_minby(case):
    rows, df = case
    prev, hist, minby = {}, {}, {}
    for k, rs in per_key(rows).items():
        for i, r in enumerate(rs):
            prev[r[0]] = rs[i - 1][3] if i else None
            hist[r[0]] = [x[3] for x in rs[max(0, i - 4): i + 1]]
            minby[r[0]] = min(rs[: i + 1], key=lambda x: (x[3], x[0]))[0]
    got = {r["seq"]: r["previous"] for r in rolling.previous_value(df, block_size=7).collect()}
    assert got == prev
    got = {r["seq"]: r["history"] for r in rolling.keyed_history(df, 5, block_size=5).collect()}
    assert got == hist
    got = {r["seq"]: r["min_seq"] for r in rolling.rolling_min_by(df, block_size=3).collect()}
    assert got == minby


def test_running_top2(case):
    rows, df = case
    want = {}
    for k, rs in per_key(rows).items():
        for i, r in enumerate(rs):
            vals = sorted((x[3] for x in rs[: i + 1]), reverse=True)
            want[r[0]] = (vals[0], vals[1] if len(vals) > 1 else None)
    out = changelog.running_top2(df, block_size=6).collect()
    assert {r["seq"]: (r["_top1"], r["_top2"]) for r in out} == want


def sustained_model(rows, interval):
    alerts_ = []
    for k, rs in per_key(rows).items():
        c = None
        for i, r in enumerate(rs):
            rise = i > 0 and r[3] > rs[i - 1][3]
            if rise and c is None:
                c = r[4]
            elif not rise and c is not None:
                if r[4] >= c + interval:
                    alerts_.append((k, c + interval))
                c = None
        if c is not None:
            alerts_.append((k, c + interval))
    return sorted(alerts_)


def per_rise_model(rows, interval):
    fired = []
    for k, rs in per_key(rows).items():
        last, pending, remembered = 0.0, set(), None
        for r in rs:
            t = r[4]
            for d in sorted(x for x in pending if x <= t):
                pending.discard(d)
                fired.append((k, d))
                remembered = None
            if r[3] > last:
                pending.add(t + interval)
                remembered = t + interval
            elif remembered is not None:
                pending.discard(remembered)
                remembered = None
            last = r[3]
        fired.extend((k, d) for d in sorted(pending))
    return sorted(fired)


def event_order(r):
    return (r[2], r[0])
