"""Compare a Spark DataFrame with rows from DuckDB as multisets."""

from __future__ import annotations

import math
from collections import Counter


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    return v


def rows_of_spark(df, digits=9):
    return [tuple(_norm(v, digits) for v in r) for r in df.collect()]


def rows_of_duck(con, sql, digits=9):
    return [tuple(_norm(v, digits) for v in r) for r in con.sql(sql).fetchall()]


def assert_same_rows(left, right, label=""):
    lc, rc = Counter(left), Counter(right)
    if lc != rc:
        only_l = list((lc - rc).elements())[:5]
        only_r = list((rc - lc).elements())[:5]
        raise AssertionError(
            f"{label}: {len(left)} vs {len(right)} rows; only left {only_l}; only right {only_r}")
