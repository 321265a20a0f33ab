"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _cell(x):
    if x is None:
        return None
    if isinstance(x, float) and math.isnan(x):
        return "NaN"
    if isinstance(x, (pd.Timestamp, dt.datetime, dt.date)) and not isinstance(x, str):
        try:
            if pd.isna(x):
                return None
        except (TypeError, ValueError):
            pass
        return pd.Timestamp(x)
    try:
        if pd.isna(x):
            return None
    except (TypeError, ValueError):
        pass
    return x


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_cell(v) for v in r) for r in pdf[cols].itertuples(index=False, name=None)]


def close(a, b, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return abs(float(a) - float(b)) <= rel * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def _nulls_for_missing_ints(a: pd.DataFrame, b: pd.DataFrame, cols: list[str]) -> None:
    """An integer column holding nulls arrives as floats with NaN on one side only."""
    for c in cols:
        fa, fb = pd.api.types.is_float_dtype(a[c]), pd.api.types.is_float_dtype(b[c])
        if fa and not fb:
            a[c] = a[c].astype(object).where(a[c].notna(), None)
        elif fb and not fa:
            b[c] = b[c].astype(object).where(b[c].notna(), None)


def assert_same_rows(
    actual: pd.DataFrame,
    expected: pd.DataFrame,
    cols: list[str],
    rel: float = 1e-9,
    atol: dict[str, float] | None = None,
) -> None:
    """Equal as multisets of rows, doubles to a relative tolerance.

    ``atol`` gives an absolute tolerance for columns that are differences of large terms
    (residuals), whose rounding scales with the terms rather than with the result."""
    assert len(actual) == len(expected), f"row counts {len(actual)} != {len(expected)}"
    actual, expected = actual.copy(), expected.copy()
    _nulls_for_missing_ints(actual, expected, cols)
    def key(r):
        out = []
        for v in r:
            if v is None:
                out.append((0, ""))
            elif isinstance(v, float):
                out.append((1, f"{v:.6g}"))
            else:
                out.append((2, str(v)))
        return tuple(out)

    a = sorted(rows_of(actual, cols), key=key)
    e = sorted(rows_of(expected, cols), key=key)
    atol = atol or {}
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            if c in atol and x is not None and y is not None:
                assert abs(float(x) - float(y)) <= atol[c], f"{c}: {ra} != {re_}"
            else:
                assert close(x, y, rel), f"{ra} != {re_}"
