"""Compact summaries of the observations table: quantile sketches, distinct-count sketches and a stratified sample."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    month,
    percentile_approx,
    row_number,
    xxhash64,
    year,
)

from aneroid.analysis.series import (
    filter_valid_keys,
    filter_plausible_pressures,
    filter_valid_readings,
)
from aneroid.functions.clock import to_epoch_hour
from aneroid.operators.joins import join_lookup
from aneroid.operators.selection import top_n_per_key
from aneroid.scratch import materialize

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# HyperLogLog sketches use 2**14 registers, for a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14


def estimate_pressure_quantiles(
    observations: DataFrame, station_regions: DataFrame
) -> DataFrame:
    """Estimate quantiles of routine pressure per region and year, and per region across all years."""
    estimates = percentile_approx("slp", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        join_lookup(
            filter_plausible_pressures(observations),
            materialize(station_regions.select("station", "region")),
            ["station"],
        )
        .withColumn("obs_year", year("obs_date"))
        .groupingSets([["region", "obs_year"], ["region"]], "region", "obs_year")
        .agg(
            count("*").alias("n_readings"),
            *[estimates[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )


def month_sketches(observations: DataFrame) -> DataFrame:
    """Compute each month's row count and mergeable HLL sketches of distinct `stations` and `station_hours`."""
    hour = to_epoch_hour(col("obs_date"))
    key_hashes = {
        "stations": xxhash64("station"),
        "station_hours": xxhash64("station", hour),
    }
    return (
        filter_valid_keys(observations)
        .groupBy(
            year("obs_date").alias("obs_year"), month("obs_date").alias("obs_month")
        )
        .agg(
            count("*").alias("n_rows"),
            *[
                hll_sketch_agg(key_hash, HLL_LG_CONFIG_K).alias(name)
                for name, key_hash in key_hashes.items()
            ],
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct stations and station-hours per month, year and overall from `month_sketches` output."""
    return sketches.rollup("obs_year", "obs_month").agg(
        F.sum("n_rows").alias("n_rows"),
        _estimate_cardinality(hll_union_agg("stations")).alias("est_stations"),
        _estimate_cardinality(hll_union_agg("station_hours")).alias(
            "est_station_hours"
        ),
    )


def stratified_sample(observations: DataFrame, size: int = 50) -> DataFrame:
    """Sample up to `size` readings per station and year, selecting those with the lowest id hashes."""
    strata_cols = ["station", "obs_year"]
    readings = filter_valid_readings(observations).select(
        "station", year("obs_date").alias("obs_year"), "id", "obs_date", "slp"
    )
    return (
        top_n_per_key(readings, strata_cols, [xxhash64("id"), "id"], size)
        .withColumn(
            "sample_no",
            row_number().over(
                Window.partitionBy(*strata_cols).orderBy("obs_date", "id")
            ),
        )
        .join(
            readings.groupBy(*strata_cols).agg(count("*").alias("n_readings")),
            strata_cols,
        )
        .select(*strata_cols, "sample_no", "n_readings", "id", "obs_date", "slp")
    )


def _estimate_cardinality(sketch: Column) -> Column:
    # An unmerged sketch's estimate depends on row order, so union it with itself to make the result deterministic.
    return hll_sketch_estimate(hll_union(sketch, sketch))
