"""Compare a Spark result with rows from an independent statement."""

from __future__ import annotations

import datetime as dt
import decimal


def norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_equal(spark_df, duck_con, sql: str, limit_report: int = 5):
    cols = spark_df.columns
    got = [tuple(norm(r[c]) for c in cols) for r in spark_df.collect()]
    res = duck_con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == cols, f"columns differ: {names} vs {cols}"
    want = [tuple(norm(v) for v in r) for r in res.fetchall()]
    got_s = sorted(got, key=sort_key)
    want_s = sorted(want, key=sort_key)
    if got_s != want_s:
        gs, ws = set(got_s), set(want_s)
        only_got = [r for r in got_s if r not in ws][:limit_report]
        only_want = [r for r in want_s if r not in gs][:limit_report]
        raise AssertionError(
            f"{len(got_s)} vs {len(want_s)} rows; only in spark: {only_got}; only in oracle: {only_want}")
    return len(got_s)
