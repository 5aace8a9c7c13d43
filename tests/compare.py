"""Multiset comparison of Spark rows with rows from another engine or a model."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(a: list[tuple], b: list[tuple], what: str = "") -> None:
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    assert not only_a and not only_b, f"{what}: only in first {only_a}; only in second {only_b}"
