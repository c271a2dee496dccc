"""Scalar readers and text functions on hand-made values, odd ones included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lotflow import functions as fn


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_sanitize_text(spark):
    got = one_col(spark, ["a", "\r", "\n", "b^c", "\r\n", "x\\ny\\rz", "back\\slash", None, "café, \"q\""],
                  lambda c: fn.sanitize_text(c, "^"))
    assert got == ["a", " ", " ", "b_c", "  ", "x y z", "back slash", None, "café, \"q\""]


def test_sanitize_text_law(spark):
    values = ["\\n\\r\n\r\\^", "no escapes", "^^", "a\\nb"]
    got = one_col(spark, values, lambda c: fn.sanitize_text(c, "^"))
    for raw, clean in zip(values, got):
        assert not any(ch in clean for ch in "\n\r\\^")
        assert len(clean) == len(raw) - raw.count("\\n") - raw.count("\\r")


def test_null_tokens(spark):
    got = one_col(spark, ["", "NA", "  NA", "None", "nan", "n/a", "#N/A N/A", "x", None], fn.null_tokens)
    assert got == [None, None, "  NA", "None", None, None, None, "x", None]


def test_normalize_name(spark):
    got = one_col(spark, ["ford", "  Ford  ", "FORD", "\tford ", "straße"], fn.normalize_name)
    assert got == ["FORD", "FORD", "FORD", "\tFORD", "STRASSE"]


def test_pack_and_unpack(spark):
    df = spark.createDataFrame([(["u1", None, "u2"],), ([],), (None,)], "xs array<string>")
    packed = [r[0] for r in df.select(fn.pack_list(F.col("xs"))).collect()]
    assert packed == ["u1||||u2", "", ""]
    back = one_col(spark, ["u1||||u2", "single", None], fn.unpack_list)
    assert back == [["u1", "u2"], ["single"], None]


def test_array_first_non_null(spark):
    df = spark.createDataFrame([([None, "b", "c"],), ([],), (None,), ([None],)], "xs array<string>")
    assert [r[0] for r in df.select(fn.array_first_non_null(F.col("xs"))).collect()] == ["b", None, None, None]


def test_parse_us_date(spark):
    got = one_col(spark, ["02/08/2021", "2/8/2021", " 2/8/2021 ", "13/45/2021", "2/30/2024", "2021-02-08", "2/8/21"],
                  fn.parse_us_date)
    d = dt.date(2021, 2, 8)
    assert got == [d, d, d, None, None, None, None]


def test_parse_timestamp(spark):
    got = one_col(spark, ["2021-02-08T10:00:00-05:00", "2021-02-08", "2021-02-08 10:00", "2021-02-08T10:00:00Z",
                          "2/8/2021 7:20:33", "2021-02-08T10:00:00.25+01:00", "2021-13-01", "yesterday"],
                  fn.parse_timestamp)
    assert got == [dt.datetime(2021, 2, 8, 10), dt.datetime(2021, 2, 8), dt.datetime(2021, 2, 8, 10),
                   dt.datetime(2021, 2, 8, 10), dt.datetime(2021, 2, 8, 7, 20, 33),
                   dt.datetime(2021, 2, 8, 10, 0, 0, 250000), None, None]


def test_parse_integer(spark):
    got = one_col(spark, ["12", " 12 ", "+5", "-7", "12.0", "", "1e3", "99999999999", "abc", None], fn.parse_integer)
    assert got == [12, 12, 5, -7, None, None, None, None, None, None]
    assert one_col(spark, ["99999999999"], lambda c: fn.parse_integer(c, bits=64)) == [99999999999]


def test_parse_boolean(spark):
    got = one_col(spark, ["true", " 1", "Yes", "y", "ON", "t", "false", "0", "n", "off", "F", "maybe", None],
                  fn.parse_boolean)
    assert got == [True] * 6 + [False] * 5 + [None, None]


def test_parse_money(spark):
    got = one_col(spark, ["1234.565", "-1.005", " 7 ", ".5", "1,234.00", "1e3", "abc"], fn.parse_money)
    assert got == [Decimal("1234.57"), Decimal("-1.01"), Decimal("7.00"), Decimal("0.50"), None, None, None]


def test_odometer_miles(spark):
    rows = [("500", "mi"), ("500", "hr"), ("500", None), ("500", "km"), ("500", "MI"), ("500", " mi"),
            ("45012.0", "mi"), (None, "km")]
    df = spark.createDataFrame(rows, "m string, u string")
    got = [r[0] for r in df.select(fn.odometer_miles("m", "u")).collect()]
    assert got == [500, 500, 500, 311, 311, 500, None, None]


def test_flags(spark):
    assert one_col(spark, ["1", " 1 ", "true", None, "0"], fn.flag_to_boolean) == [True, True, False, False, False]
    run = dt.date(2024, 4, 1)
    assert one_col(spark, ["1", "true", None], lambda c: fn.flag_to_date(c, run)) == [run, None, None]
    assert one_col(spark, ["Yes", "1", "no", None], lambda c: fn.boolean_to_date(c, run)) == [run, run, None, None]


def test_sentinels(spark):
    df = spark.createDataFrame([(None, None), ("a", dt.datetime(2024, 1, 1))], "t string, ts timestamp_ntz")
    got = df.select(fn.sentinel_text("t"), fn.sentinel_timestamp("ts")).collect()
    assert [tuple(r) for r in got] == [("", dt.datetime(2020, 1, 1)), ("a", dt.datetime(2024, 1, 1))]
