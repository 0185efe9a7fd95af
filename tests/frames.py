"""Order-insensitive comparison of query results from Spark and DuckDB.

Rows are compared as multisets of normalised tuples: floats to a number of
significant digits (NaN and null kept apart), timestamps as UTC microseconds,
lists as tuples and maps as sorted pairs.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

_EPOCH = dt.datetime(1970, 1, 1)


def norm(v, digits: int = 10):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.{digits}g}") + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        delta = v - _EPOCH
        return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
    if isinstance(v, dict):
        return tuple(sorted((norm(k, digits), norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def multiset(rows, digits: int = 10) -> Counter:
    return Counter(tuple(norm(v, digits) for v in r) for r in rows)


def diff(left_rows, right_rows, digits: int = 10, show: int = 5) -> str | None:
    """None when both row lists hold the same rows; else a short description."""
    a, b = multiset(left_rows, digits), multiset(right_rows, digits)
    if a == b:
        return None
    only_a = list((a - b).items())[:show]
    only_b = list((b - a).items())[:show]
    return (
        f"rows {sum(a.values())} vs {sum(b.values())}; only left {sum((a - b).values())}: {only_a}; "
        f"only right {sum((b - a).values())}: {only_b}"
    )
