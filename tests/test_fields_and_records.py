"""Field splitting, tolerant typing, fixed-width and comma-separated records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeload.functions.fields import field, gender_code, phone, split_trimmed, typed
from lakeload.functions.records import csv_fields, fixed_width


def test_split_keeps_empty_and_trims(spark):
    df = spark.createDataFrame([(" a | b||c ",), ("x",), ("",)], "raw string")
    got = [r[0] for r in df.select(split_trimmed("raw")).collect()]
    assert got == [["a", "b", "", "c"], ["x"], [""]]


def test_field_past_end_and_empty_are_null(spark):
    df = spark.createDataFrame([("a||c",)], "raw string").select(split_trimmed("raw").alias("f"))
    row = df.select(field(F.col("f"), 0), field(F.col("f"), 1), field(F.col("f"), 5)).first()
    assert list(row) == ["a", None, None]


def test_typed_values_never_fail(spark):
    rows = [("12",), (" 7 ",), ("1.5",), ("x",), (None,), ("2017-02-30 10:00:00",), ("2019-01-01 01:02:03",)]
    df = spark.createDataFrame(rows, "v string").select(F.trim("v").alias("v"))
    got = df.select(typed(F.col("v"), "int").alias("i"), typed(F.col("v"), "timestamp").alias("t")).collect()
    assert [r.i for r in got] == [12, 7, None, None, None, None, None]
    assert got[6].t == dt.datetime(2019, 1, 1, 1, 2, 3)
    assert got[5].t is None


def test_flags_and_codes(spark):
    df = spark.createDataFrame([("1",), ("0",), (None,), ("true",)], "v string")
    got = df.select(typed(F.col("v"), "flag"), typed(F.col("v"), "bool")).collect()
    assert [tuple(r) for r in got] == [(True, False), (False, False), (False, False), (False, True)]
    g = spark.createDataFrame([("f",), ("M",), ("X",), (None,)], "g string").select(gender_code(F.col("g"))).collect()
    assert [r[0] for r in g] == ["F", "M", "U", "U"]


def test_phone_format(spark):
    df = spark.createDataFrame(
        [("1", "259", "884-3701", None), (None, "310", "453-6021", "12"), ("1", None, "555-0000", None), ("1", "2", None, None)],
        "c string, a string, l string, e string",
    )
    got = [r[0] for r in df.select(phone(F.col("c"), F.col("a"), F.col("l"), F.col("e"))).collect()]
    assert got == ["+1 (259) 884-3701", "(310) 453-6021 x12", "+1 555-0000", None]


def test_fixed_width_short_line(spark):
    layout = (("a", 3, "string"), ("n", 4, "int"), ("d", 8, "date8"), ("rest", None, "string"))
    df = spark.createDataFrame([("abc  1220190102 tail  ",), ("xy",), ("abc12x 20191332",)], "raw string")
    got = [tuple(r) for r in df.select(*fixed_width(F.col("raw"), layout)).collect()]
    assert got[0] == ("abc", 12, dt.date(2019, 1, 2), "tail")
    assert got[1] == ("xy", None, None, None)
    assert got[2] == ("abc", None, None, None)


def test_csv_quotes_and_commas(spark):
    layout = (("id", "string"), ("name", "string"), ("note", "string"), ("n", "int"))
    # Made-up records for the test.
    lines = [('A1,"Smith, J","say ""hi""", 5 ',), ("A2,,x,abc",), ("A3,b",)]
    df = spark.createDataFrame(lines, "raw string")
    got = [tuple(r) for r in df.select(*csv_fields(F.col("raw"), layout)).collect()]
    assert got == [("A1", "Smith, J", 'say "hi"', 5), ("A2", None, "x", None), ("A3", "b", None, None)]
