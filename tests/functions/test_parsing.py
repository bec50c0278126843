"""Tests for strict parsing of numbers, timestamps and packed fields. The malformed inputs are synthetic."""

from pyspark.sql.functions import col

from aneroid.functions import parsing
from tests.awkward import INVALID_TIMESTAMPS, EDGE_CASE_NUMBERS
from tests.support import at, make_df, collect_sorted_rows


def apply_to_texts(spark, parser, texts):
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(collect_sorted_rows(df.select("text", parser(col("text")))))


def test_decimal_parses_only_plain_decimals(spark):
    expected = dict.fromkeys([*EDGE_CASE_NUMBERS, None]) | {
        " +12 ": 12.0,
        "-0": 0.0,
        "012.3": 12.3,
    }
    assert apply_to_texts(spark, parsing.decimal, expected) == expected


def test_report_time_accepts_unpadded_fields_and_ignores_time_zone(spark):
    expected = dict.fromkeys(INVALID_TIMESTAMPS) | {
        "2024-9-3T1:2:3": at("2024-09-03 01:02:03"),
        "2024-03-10T02:30:00": at("2024-03-10 02:30"),
        "2024-02-29T23:59:59": at("2024-02-29 23:59:59"),
    }
    assert apply_to_texts(spark, parsing.report_time, expected) == expected


def test_compact_date_requires_valid_eight_digit_date(spark):
    expected = dict.fromkeys(
        [
            "2024",
            "20230229",
            "20241301",
            " 20240101",
            "202401011",
            "2024-01-01",
            "",
            None,
        ]
    )
    expected["20000229"] = at("2000-02-29")
    assert apply_to_texts(spark, parsing.compact_date, expected) == expected


def test_part_returns_null_if_missing_and_preserves_empty_string(spark):
    expected = {
        "01,0025,9,5": "0025",
        "01,0025": "0025",
        "01,": "",
        "01": None,
        "": None,
        None: None,
    }
    assert (
        apply_to_texts(spark, lambda packed: parsing.part(packed, 2), expected)
        == expected
    )


def test_has_decimal_part_is_consistent_with_decimal_parsing(spark):
    texts = [
        pattern.format(number)
        for number in EDGE_CASE_NUMBERS
        for pattern in ("{}", "1,{}", "1,{},1")
    ] + [None]
    values = apply_to_texts(
        spark, lambda packed: parsing.decimal(parsing.part(packed, 2)), texts
    )
    checks = apply_to_texts(
        spark, lambda packed: parsing.has_decimal_part(packed, 2), texts
    )
    assert checks == {text: value is not None for text, value in values.items()}
