"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime
import math
from collections import Counter


def norm(v, places: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def as_bag(rows, places: int = 6) -> Counter:
    return Counter(tuple(norm(x, places) for x in r) for r in rows)


def _key(row) -> tuple:
    """Sort key: exact for non-floats, coarse for floats, NULL first."""
    out = []
    for v in row:
        v = norm(v, 3)
        out.append((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) or isinstance(v, bool) else (2, v))
    return tuple(out)


def _close(a, b) -> bool:
    a, b = norm(a, 12), norm(b, 12)
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, duck_result, places: int = 6) -> None:
    """Same columns and the same multiset of rows, doubles equal to about 1e-9."""
    cols = [d[0] for d in duck_result.description]
    drows = duck_result.fetchall()
    assert spark_df.columns == cols
    srows = spark_df.collect()
    if as_bag(srows, places) == as_bag(drows, places):
        return
    assert len(srows) == len(drows), f"{len(srows)} rows vs {len(drows)}"
    for a, b in zip(sorted((tuple(r) for r in srows), key=_key), sorted(drows, key=_key)):
        assert all(_close(x, y) for x, y in zip(a, b)), f"spark {a} vs duck {b}"
