"""Tests for column expressions."""

from datetime import date, datetime

from pyspark.sql.functions import col

from playlake.functions import text, utc
from playlake.star.dimensions import calendar_fields
from tests.compare import assert_rows
from tests.samples import make_df, to_epoch_ms


def test_calendar_fields_use_utc(spark):
    timestamps = [
        "2019-12-30 00:00",
        "2020-12-31 23:59:59.999",
        "1969-12-31 23:59:59.999",
        "0001-01-01",
        "9999-12-31",
    ]
    df = make_df(
        spark, [(to_epoch_ms(timestamp),) for timestamp in timestamps], "ts bigint"
    )
    expected = [
        (
            dt.hour,
            dt.timetuple().tm_yday,
            dt.isocalendar().week,
            dt.month,
            dt.year,
            dt.isoweekday() % 7 + 1,
        )
        for dt in map(datetime.fromisoformat, timestamps)
    ]
    assert_rows(df.select(*calendar_fields(col("ts"))), expected)


def test_weeks_start_on_monday_and_milliseconds_are_preserved(spark):
    sunday = make_df(spark, [(to_epoch_ms("2020-03-01 23:59:59.123"),)], "ts bigint")
    assert_rows(
        sunday.select(utc.timestamp("ts"), utc.week_start("ts"), utc.month_start("ts")),
        [
            (
                datetime(2020, 3, 1, 23, 59, 59, 123_000),
                date(2020, 2, 24),
                date(2020, 3, 1),
            )
        ],
    )


def test_out_of_range_timestamps_return_null(spark):
    values = [None, utc.FIRST_MS - 1, utc.LAST_MS + 1, -(2**63), 2**63 - 1]
    df = make_df(spark, [(value,) for value in values], "ts bigint")
    fields = df.select(
        utc.timestamp("ts"),
        utc.date("ts"),
        utc.hour("ts"),
        utc.floor_to("ts", utc.HOUR_MS),
    )
    assert_rows(fields.distinct(), [(None, None, None, None)])


def test_match_key_concatenates_without_separator_and_propagates_nulls(spark):
    tracks = [("ab", "c", 215.0), ("", "", 98.25), (None, "c", 1.0), ("a", "c", None)]
    keys = make_df(spark, tracks, "t string, a string, s double").select(
        text.match_key("t", "a", "s")
    )
    assert_rows(keys, [("abc215.0",), ("98.25",), (None,), (None,)])


def test_format_decimal_avoids_scientific_notation(spark):
    texts = [
        "10000000.0",
        "12345678.9",
        "-1500000000000.0",
        "0.0005",
        "-0.00001234",
        "0.001",
        "215.0",
        "0.0",
        "NaN",
    ]
    numbers = make_df(
        spark, [(float(value),) for value in [*texts, "Infinity"]], "length double"
    )
    assert_rows(
        numbers.select(text.format_decimal("length")), zip([*texts, "Infinity"])
    )


def test_fingerprint_avoids_concatenation_collisions(spark):
    rows = [
        ("ab", "c"),
        ("a", "bc"),
        (None, ""),
        ("", None),
        ("-", ""),
        ("1:a", ""),
        (None, None),
    ]
    fingerprints = make_df(spark, rows, "a string, b string").select(
        text.fingerprint(col("a"), col("b"))
    )
    assert fingerprints.distinct().count() == len(rows)


def test_platform_extracts_first_item_in_parentheses(spark):
    expected = [
        ('"App/1 ( Desk 10 ; x64) Kit (other)"', "Desk 10"),
        ("App (Phone)", "Phone"),
        ("App (open", "open"),
        ("App ( ;x)", "unknown"),
        ("App", "unknown"),
        (None, "unknown"),
    ]
    user_agents = make_df(spark, expected, "agent string")
    assert_rows(user_agents.select("agent", text.platform("agent")), expected)


def test_normalize_text_changes_only_case_and_ascii_spaces(spark):
    names = make_df(spark, [("  The   ÉND\t ",)], "name string")
    assert_rows(names.select(text.normalize_text("name")), [("the énd\t",)])
