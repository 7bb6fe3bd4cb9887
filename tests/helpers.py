"""Comparison helpers for the tests."""

from __future__ import annotations

import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def bag(rows) -> Counter:
    """Rows as a multiset of tuples, with floats rounded and times as text."""
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
