"""Compare a Spark result with a reference result as multisets.

Rows are matched after sorting on every column; doubles compare with a
relative tolerance, NaN equals NaN, and -0.0 equals 0.0.
"""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, v)
    try:
        if pd.isna(v):
            return (0, "")
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
    return (3, v)


def _key(row):
    out = []
    for v in row:
        t, x = _norm(v)
        out.append((t, round(x, 6) if isinstance(x, float) else (str(x) if t == 3 else x)))
    return tuple(out)


def _equal(a, b, rel: float, abs_tol: float) -> bool:
    ta, xa = _norm(a)
    tb, xb = _norm(b)
    if ta != tb:
        if {ta, tb} <= {2, 3}:
            try:
                return math.isclose(float(xa), float(xb), rel_tol=rel, abs_tol=abs_tol)
            except (TypeError, ValueError):
                return False
        return False
    if ta == 2:
        if math.isinf(xa) or math.isinf(xb):
            return xa == xb
        return math.isclose(xa, xb, rel_tol=rel, abs_tol=abs_tol)
    if ta == 3 and isinstance(xa, (int, float)) and isinstance(xb, (int, float)):
        return math.isclose(float(xa), float(xb), rel_tol=rel, abs_tol=abs_tol)
    return xa == xb


def multiset_diff(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-6) -> str | None:
    """None when equal as multisets, else a short description of the first difference."""
    if len(actual) != len(expected):
        return f"row counts differ: {len(actual)} vs {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        if len(ra) != len(re_) or not all(_equal(x, y, rel, abs_tol) for x, y in zip(ra, re_)):
            return f"row {i} differs: {ra!r} vs {re_!r}"
    return None
