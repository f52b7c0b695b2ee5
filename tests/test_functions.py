"""Tests for parsing numbers and timestamps, and for formatting timestamps."""

from pyspark.sql import functions as F

from candlemill.functions import numbers, text, times
from tests.helpers import at, make_df


def applied(spark, function, inputs, data_type="string"):
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return dict(df.select("x", function(F.col("x"))).collect())


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"1.5": 1.5, " -2 ": -2.0, "+.5": 0.5, "3.": 3.0, "1e3": 1000.0, "0": 0.0}
    invalid = [
        "1,204.50",
        "NaN",
        "inf",
        "1e999",
        "0x10",
        "1d",
        "1f",
        "",
        "\t1",
        "1\n",
        None,
    ]
    expected = {**valid, **dict.fromkeys(invalid)}
    assert applied(spark, numbers.parse_number, expected) == expected


def test_parse_volume_rounds_half_to_even_within_int64_range(spark):
    expected = {
        "2.5": 2,
        "3.5": 4,
        "-2.5": -2,
        "1.2e4": 12000,
        "9007199254740993": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        **dict.fromkeys(
            ["9223372036854775808", "-9223372036854775809", "9e30", "x", None], 0
        ),
    }
    assert applied(spark, numbers.parse_volume, expected) == expected


def test_parse_time_drops_offset_and_returns_null_for_invalid_input(spark):
    expected = {
        "2026-01-02": at("2026-01-02"),
        " 2026-01-02 09:30 ": at("2026-01-02 09:30"),
        "2026-01-02T09:30:00+08:00": at("2026-01-02 09:30"),
        "2026-01-02T09:30:00.1234569Z": at("2026-01-02 09:30:00.123456"),
        "2026-03-08 02:30": at("2026-03-08 02:30"),
        **dict.fromkeys(
            ["2026-02-30", "2026-01-02 24:00", "2026-01-02 09:30:60", "2026-1-2"]
        ),
        **dict.fromkeys(["0000-01-01", "2026", "today", "20260102T0930", "", None]),
    }
    assert applied(spark, times.parse_time, expected) == expected


def test_parse_news_time_accepts_compact_format(spark):
    expected = {
        "20260102T0930": at("2026-01-02 09:30"),
        " 20260102T093005 ": at("2026-01-02 09:30:05"),
        "2026-01-02T09:30:00Z": at("2026-01-02 09:30"),
        **dict.fromkeys(
            ["20261302T0930", "20260102T09300", "20260102", "20260102T0930Z"]
        ),
    }
    assert applied(spark, times.parse_news_time, expected) == expected


def test_parse_user_time_can_resolve_date_to_end_of_day(spark):
    expected = {
        "2026/01/10": at("2026-01-10 23:59:59"),
        "2026-01-10T08:00": at("2026-01-10 08:00"),
        **dict.fromkeys(["10.01.2026", "2026-01-10 08:00Z", "2026-02-29"]),
    }
    actual = applied(
        spark, lambda x: times.parse_user_time(x, end_of_day=True), expected
    )
    assert actual == expected


def test_parse_epoch_returns_null_when_out_of_range(spark):
    expected = {
        "1767346200": at("2026-01-02 09:30"),
        "1767346200.25": at("2026-01-02 09:30:00.25"),
        "-1": at("1969-12-31 23:59:59"),
        **dict.fromkeys(["1e18", "-1e300", "soon"]),
    }
    assert applied(spark, lambda x: times.parse_epoch(x, 1), expected) == expected


def test_timestamp_in_session_time_zone_dst_gap_is_not_shifted(spark):
    ts = at("2026-03-08 02:30:07.5")
    expected = {
        times.second_text: "2026-03-08 02:30:07",
        times.utc_iso_text: "2026-03-08T02:30:07.500000+00:00",
        times.compact_minute_text: "20260308T0230",
        times.epoch_seconds: 1772937007,
        times.epoch_micros: 1772937007_500000,
        times.whole_second: at("2026-03-08 02:30:07"),
        times.hour_start: at("2026-03-08 02:00"),
        times.week_start: at("2026-03-02"),
    }
    df = make_df(spark, "x timestamp_ntz", [(ts,)])
    assert list(df.select(*(f(F.col("x")) for f in expected)).first()) == list(
        expected.values()
    )


def test_strip_trims_unicode_whitespace(spark):
    padded = "\N{NO-BREAK SPACE}\t a  b\r\n\N{IDEOGRAPHIC SPACE}"
    assert applied(spark, text.strip, [padded]) == {padded: "a  b"}
