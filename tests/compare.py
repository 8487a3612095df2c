"""Order-insensitive comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def canon(v):
    """A comparable form of one value: NULL and NaN alike, numbers rounded, times naive."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return None
        return round(f, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(records, columns=None) -> Counter:
    out = Counter()
    for r in records:
        vals = [r[c] for c in columns] if columns is not None else list(r)
        out[tuple(canon(x) for x in vals)] += 1
    return out


def assert_same_rows(spark_df, duck_rel_rows, duck_columns, limit_report: int = 5) -> None:
    """Spark DataFrame and DuckDB rows hold the same multiset of rows (by column name)."""
    cols = spark_df.columns
    assert sorted(cols) == sorted(duck_columns), (cols, duck_columns)
    left = rows_of(spark_df.collect(), cols)
    idx = [duck_columns.index(c) for c in cols]
    right = rows_of([[row[i] for i in idx] for row in duck_rel_rows])
    only_left = left - right
    only_right = right - left
    assert not only_left and not only_right, (
        f"{sum(only_left.values())} rows only in Spark, e.g. {list(only_left)[:limit_report]}; "
        f"{sum(only_right.values())} rows only in SQL, e.g. {list(only_right)[:limit_report]}"
    )
