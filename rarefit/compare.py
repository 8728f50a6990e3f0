"""Compare a Spark result with rows from another engine, ignoring row order.

Used by the tests: doubles compare with a relative tolerance, NaN equals NaN
and null equals null; rows are matched after sorting on a rounded key."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence


def _norm(v, digits: int):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (3, float(f"{v:.{digits}g}"))
    if isinstance(v, int):
        return (3, float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (4, v.isoformat())
    return (5, str(v))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return _norm(a, 0) == _norm(b, 0)
    return a == b


def diff_rows(left: Iterable[Sequence], right: Iterable[Sequence], rel: float = 1e-6, digits: int = 6) -> str | None:
    """None when the two multisets of rows agree, else a short description."""
    lt = sorted((tuple(r) for r in left), key=lambda r: tuple(_norm(v, digits) for v in r))
    rt = sorted((tuple(r) for r in right), key=lambda r: tuple(_norm(v, digits) for v in r))
    if len(lt) != len(rt):
        return f"row counts differ: {len(lt)} vs {len(rt)}"
    bad = 0
    first = None
    for a, b in zip(lt, rt):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            bad += 1
            first = first or (a, b)
    if bad:
        return f"{bad} rows differ, first: {first[0]} vs {first[1]}"
    return None
