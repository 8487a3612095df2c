"""Files with different separators, and rolling distinct counts from daily sketches."""

from __future__ import annotations

import datetime as dt
import random

from lakeload.plans.active_accounts import active_accounts, daily_sketches
from lakeload.sources.delimited_files import parse_delimited

LAYOUT = (("a", "string"), ("b", "int"), ("c", "string"))


def test_each_file_is_parsed_by_its_separator(spark):
    """Made-up lines; some have quotes that are never closed."""
    files = {
        "comma": ['x,1,y', '"x, ""q""", 2 ,', '"x,3,y|z', "x", "a|b,4,c,more"],
        "pipe": ["x|1|y", '"x|y"|2|"1,2"', 'x,y,z|no|', '"x|3|y', "||"],
        "tab": ["x\t1\ty", '"x\t"\t2\t', '\t\t"', "\t5\t"],
    }
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    found = parse_delimited(spark.createDataFrame(rows, "file_name string, line_no long, record string"), LAYOUT)
    got = {(r.file_name, r.line_no): (r.a, r.b, r.c) for r in found.collect()}
    assert {r.file_name: r.delimiter for r in found.collect()} == {"comma": ",", "pipe": "|", "tab": "\t"}
    assert [got["comma", i] for i in range(1, 6)] == [("x", 1, "y"), ('x, "q"', 2, None), ('"x', 3, "y|z"), ("x", None, None), ("a|b", 4, "c")]
    assert [got["pipe", i] for i in range(1, 6)] == [("x", 1, "y"), ("x|y", 2, "1,2"), ("x,y,z", None, None), ('"x', 3, "y"), (None, None, None)]
    assert [got["tab", i] for i in range(1, 5)] == [("x", 1, "y"), ("x\t", 2, None), (None, None, '"'), (None, 5, None)]


def test_periods_match_exact_counts(spark):
    pick, start = random.Random(8), dt.datetime(2020, 1, 1, 12)
    trades = [(pick.choice([1, 2]), start + dt.timedelta(days=pick.randrange(900)), pick.choice([None, pick.randrange(3000)])) for _ in range(9000)]
    trades += [(1, start + dt.timedelta(days=2000), None), (1, start + dt.timedelta(days=3000), 5), (1, None, 6)]
    sketches = daily_sketches(spark.createDataFrame(trades, "batch_id int, trade_dts timestamp, account_id long"))
    found = active_accounts(sketches).collect()
    days = {}
    for _, at, account in trades:
        if at:
            days.setdefault(at.date(), set()).add(account)
    assert {r.trade_date for r in found} == set(days)
    for r in found[::7] + [r for r in found if r.trade_date.year > 2024]:
        for n in (7, 30, 365):
            period = (r.trade_date - dt.timedelta(days=i) for i in range(n))
            exact = len(set().union(*(days.get(day, set()) for day in period)) - {None})
            assert abs(r[f"accounts_{n}d"] - exact) <= (0.05 * exact if exact > 1 else 0), (r, n, exact)
