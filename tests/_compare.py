"""Order-insensitive comparison of result rows, tolerant of float noise."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _value(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (list, np.ndarray)):
        return tuple(_value(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_datetime64().astype("datetime64[us]").astype("int64")
    if isinstance(v, dt.datetime):
        return pd.Timestamp(v).to_datetime64().astype("datetime64[us]").astype("int64")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return round(float(v), 6)
    if hasattr(v, "item"):
        return _value(v.item())
    return v


def _dates(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            s = df[c]
            if (s.dropna() == s.dropna().dt.normalize()).all() and ("date" in c or c.endswith("_week")):
                df[c] = s.dt.date
    return df


def rows(df: pd.DataFrame) -> list[tuple]:
    df = _dates(df).astype(object).where(pd.notna(df), None)
    out = [tuple(_value(v) for v in r) for r in df.itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(actual.columns) == list(expected.columns)
    a, b = rows(actual), rows(expected)
    assert len(a) == len(b)
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:2]}"
