"""Test publishing to a relational database, using an embedded in-process database."""

import pytest
from aneroid.periods import Period
from aneroid.sources.database import SETTINGS_PREFIX, Database
from aneroid.warehouse.tables import (
    BARO_IMPACT,
    OBSERVATIONS,
    RAW_OBSERVATIONS,
    REGIONS,
)
from tests.support import at, make_observation, make_raw_report, overwrite_table

SEPTEMBER = Period(2024, 9)
PUBLISHED_ROWS = [
    (at("2024-08-31 23:59:59.999999"),),
    (at("2024-09-03 01:53"),),
    (at("2024-09-03 01:53"),),
]


@pytest.fixture
def database(spark):
    return Database.for_trial(spark)


@pytest.fixture
def tables(warehouse):
    overwrite_table(
        warehouse,
        OBSERVATIONS,
        [make_observation(1, PUBLISHED_ROWS[0][0]), make_observation(2, "2024-09-01")],
    )
    overwrite_table(warehouse, RAW_OBSERVATIONS, [make_raw_report(), make_raw_report()])
    return warehouse.snapshot()


def test_rejects_non_utc_jvm_time_zone(spark):
    time_zone_class = spark._jvm.java.util.TimeZone
    original_zone = time_zone_class.getDefault()
    time_zone_class.setDefault(time_zone_class.getTimeZone("America/Chicago"))
    try:
        with pytest.raises(RuntimeError, match="user.timezone=UTC"):
            Database.for_trial(spark)
    finally:
        time_zone_class.setDefault(original_zone)


def test_connection_details_are_read_from_config_and_hidden_from_repr(spark, setting):
    assert Database.configured(spark) is None
    # The URL and password are dummy values.
    setting(f"{SETTINGS_PREFIX}url", "jdbc:postgresql://db.example/weather")
    setting(f"{SETTINGS_PREFIX}password", "made-up")
    db = Database.configured(spark)
    assert (db.url, db.options) == (
        "jdbc:postgresql://db.example/weather",
        {"password": "made-up"},
    )
    assert "made-up" not in repr(db) and "db.example" not in repr(db)
