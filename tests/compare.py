"""Order-free comparison of a Spark result with a pandas frame."""

import math
from decimal import Decimal

import pandas as pd


def _norm(v):
    """A comparable form of one value: numbers as floats rounded to 6 places,
    times as ISO text, every kind of missing value as None."""
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if not isinstance(v, (list, dict, tuple)) and pd.isna(v):
        return None
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    return v


def rows_of(pdf: pd.DataFrame, cols):
    return sorted((tuple(_norm(v) for v in rec) for rec in pdf[cols].itertuples(index=False, name=None)), key=repr)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    return a == b


def assert_same(sdf, expected: pd.DataFrame):
    """Same rows in any order; numbers equal to about nine significant digits."""
    cols = list(sdf.columns)
    got = rows_of(sdf.toPandas(), cols)
    want = rows_of(expected, cols)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(x, y) for x, y in zip(g, w)), (g, w)
