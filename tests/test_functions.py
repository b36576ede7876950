"""Column rules on made-up edge cases, under a session zone with daylight saving."""

import datetime as dt

from pyspark.sql import functions as F

from ordermart.functions.scalars import (
    blank_to_null,
    pad_zip,
    parse_double_text,
    parse_int_text,
    parse_money,
    parse_score,
    parse_time,
    seconds_between,
)


def test_parsers(spark):
    rows = [
        ("2018-02-28 10:00:00", "12.50", " 5 ", " 1e3 ", " -7 ", "  \t", "7373"),
        ("2018-02-30 10:00:00", "12,50", "4.0", "2.0", "2.0", "", "123456"),
        ("2018-02-28T10:00:00", "1.234,56", "five", "R$ 30", "+3", " x ", None),
        ("0000-00-00 00:00:00", "-3", "10", ".5", "1kg", None, "01234"),
    ]
    df = spark.createDataFrame(rows, "t string, m string, s string, d string, i string, b string, z string")
    out = df.select(
        parse_time("t").alias("t"), parse_money("m").alias("m"), parse_score("s").alias("s"),
        parse_double_text("d").alias("d"), parse_int_text("i").alias("i"), blank_to_null("b").alias("b"),
        pad_zip("z").alias("z"),
    ).collect()
    assert out[0].t == dt.datetime(2018, 2, 28, 10) and [r.t for r in out[1:]] == [None, None, None]
    assert [str(r.m) if r.m is not None else None for r in out] == ["12.50", None, None, "-3.00"]
    assert [r.s for r in out] == [5, None, None, 10]
    assert [r.d for r in out] == [1000.0, 2.0, None, 0.5]
    assert [r.i for r in out] == [-7, None, 3, None]
    assert [r.b for r in out] == [None, None, " x ", None]
    assert [r.z for r in out] == ["07373", "123456", None, "01234"]


def test_seconds_between_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        # 2018-11-04 00:00 local time did not exist in Sao Paulo (clocks moved forward).
        df = spark.createDataFrame(
            [("2018-11-03 23:30:00", "2018-11-04 01:30:00"), ("2018-02-17 23:00:00", "2018-02-18 01:00:00")],
            "a string, b string",
        )
        got = [r.s for r in df.select(seconds_between(parse_time("a"), parse_time("b")).alias("s")).collect()]
        assert got == [7200, 7200]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
