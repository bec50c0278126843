"""Station lookups from the dimension tables. Duplicate keys resolve to the row with the highest id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from aneroid.functions.geo import is_valid_position
from aneroid.operators.selection import deduplicate_by_max_id
from aneroid.transforms.dimensions import clean_time_zones, time_zones


def current_locations(locations: DataFrame, *columns: str) -> DataFrame:
    """Return one row per `station`, with the requested columns."""
    valid_locations = locations.filter(col("station").isNotNull())
    return deduplicate_by_max_id(
        valid_locations, ["station"], "location_id", columns
    ).drop("location_id")


def current_regions(regions: DataFrame) -> DataFrame:
    """Return one row per `state`, with `region`, `sub_region` and `tz_abbreviation`."""
    return deduplicate_by_max_id(
        regions, ["state"], "id", ["region", "sub_region", "tz_abbreviation"]
    ).drop("id")


def station_regions(locations: DataFrame, regions: DataFrame) -> DataFrame:
    """Return one row per `station` that has a region, with its name, state and region attributes."""
    joined = current_locations(locations, "station_name", "state").join(
        current_regions(regions), "state"
    )
    return joined.filter(col("region").isNotNull())


def station_states(locations: DataFrame) -> DataFrame:
    """Return `station` and `state` for stations with a non-empty state."""
    return current_locations(locations, "state").filter(col("state") != "")


def station_positions(locations: DataFrame) -> DataFrame:
    """Return `station`, `lat` and `lon` for stations with valid coordinates."""
    return current_locations(locations, "lat", "lon").filter(
        is_valid_position(col("lat"), col("lon"))
    )


def with_place(series: DataFrame, places: DataFrame) -> DataFrame:
    """Join a series already partitioned by station (e.g. after a window) to a lookup with one row per station.

    Uses a sort-merge join, so only `places` is shuffled and nothing is broadcast.
    """
    return series.join(places.hint("merge"), "station")


def timezone_offsets(raw_zones: DataFrame) -> DataFrame:
    """Return the `utc_offset` in hours for each `tz_abbreviation`, taking the minimum if there are several."""
    zones = time_zones(clean_time_zones(raw_zones))
    return zones.groupBy(col("abbreviation").alias("tz_abbreviation")).agg(
        F.min("utc_offset").alias("utc_offset")
    )
