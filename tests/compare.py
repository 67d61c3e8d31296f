"""Comparing result sets: as multisets of rows, floats to a relative tolerance, times in UTC."""

import datetime as dt
import math


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return norm(v.item())
    return v


def _sort_key(row):
    return repr(tuple(float(f"{x:.4g}") if isinstance(x, float) else x for x in row))


def rows_of(records, columns):
    return sorted((tuple(norm(r[c]) for c in columns) for r in records), key=_sort_key)


def same_value(a, b, rel=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, want, columns, rel=1e-6):
    g, w = rows_of(got, columns), rows_of(want, columns)
    assert len(g) == len(w), (len(g), len(w))
    diff = [(a, b) for a, b in zip(g, w) if not same_value(a, b, rel)]
    assert not diff, diff[:5]
