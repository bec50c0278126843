"""Test unit conversions against exact decimal arithmetic for every value the source can encode."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from aneroid.functions import units
from aneroid.functions.measures import CONVERTED_MISSING_CODES
from aneroid.transforms.cleaning import clean
from aneroid.warehouse.tables import RAW_OBSERVATIONS
from tests.support import make_df, make_raw_report, collect_sorted_rows

CONVERSIONS = {
    "temperature": (units.fahrenheit, range(-9999, 10000), "0.18", 32),
    "pressure": (units.inches_of_mercury, range(100_000), "0.002953", 0),
    "wind": (units.miles_per_hour, range(10_000), "0.223694", 0),
    "distance": (units.miles, range(1_000_000), "0.000621371", 0),
    "elevation": (
        lambda tenths: units.metres_to_feet(tenths / 10),
        range(-9999, 100_000),
        "0.328084",
        0,
    ),
    "precipitation": (units.inches, range(10_000), "0.00393701", 0),
}


@pytest.mark.parametrize("quantity", CONVERSIONS)
def test_every_encodable_value_converts_exactly(spark, quantity):
    convert, codes, factor, offset = CONVERSIONS[quantity]
    actual = (
        spark.range(codes.start, codes.stop)
        .select(convert(col("id")))
        .toArrow()[0]
        .to_pylist()
    )
    expected = [
        float(
            (code * Decimal(factor) + offset).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        for code in codes
    ]
    assert [
        code
        for code, value, exact in zip(codes, actual, expected, strict=True)
        if value != exact
    ] == []


def test_round_half_up_rounds_ties_away_from_zero_and_avoids_negative_zero(spark):
    df = make_df(
        spark, "value double", [(1.005,), (-1.005,), (0.125,), (-0.001,), (None,)]
    )
    actual = df.select(units.round_half_up(col("value"))).toArrow()[0].to_pylist()
    assert list(map(repr, actual)) == ["1.01", "-1.01", "0.13", "0.0", "None"]


def test_missing_value_codes_convert_to_sentinels_used_in_profiling(spark):
    codes = {
        "wnd": "999,9,9,9999,9",
        "cig": "99999",
        "vis": "999999",
        "tmp": "+9999",
        "dew": "+9999",
        "slp": "99999",
    }
    cleaned_df = clean(
        make_df(spark, RAW_OBSERVATIONS, [make_raw_report(**codes, aa1="99,9999,9,9")])
    )
    assert collect_sorted_rows(cleaned_df, *CONVERTED_MISSING_CODES) == [
        tuple(CONVERTED_MISSING_CODES.values())
    ]
