"""Plans for time-based pressure changes, per station and across regions."""

from pyspark.sql import DataFrame, SparkSession

from aneroid.analysis import hourly, regional, tendency
from aneroid.plans.inputs import Inputs


def pressure_change_by_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's pressure change over 3, 6 and 24 hours of elapsed time.

    Unlike row-based lags, these are comparable between stations with different reporting frequencies.
    """
    return tendency.asof_pressure_changes(Inputs(spark, data_dir).observations)


def rolling_pressure_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its station's minimum, maximum and mean pressure over a trailing 24-hour window.

    `below_peak` is the drop from the window maximum, regardless of when in the window the drop began.
    """
    return tendency.rolling_pressure_stats(Inputs(spark, data_dir).observations)


def pressure_fall_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of continuously falling pressure, with their duration and total drop.

    An episode ends when pressure rises or an hour is missing. Only drops of at least 0.10 inHg are returned.
    """
    return tendency.find_pressure_fall_episodes(Inputs(spark, data_dir).observations)


def pressure_troughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours when a front or low passed a station, with the associated wind and rain.

    Each passage yields one row, so the result serves as an event table for studying the impact of pressure changes.
    """
    return tendency.find_troughs(Inputs(spark, data_dir).observations)


def pressure_swing_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the multi-year trend in each station's large 24-hour pressure swings.

    Only matching calendar months are compared, so seasonality and data gaps do not create spurious trends.
    """
    return hourly.swing_trends(Inputs(spark, data_dir).observations)


def hourly_pressure_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample pressure to one value per station and hour, interpolating short gaps.

    Gaps of up to six hours are interpolated and flagged as `filled`; longer outages are left unfilled.
    """
    return tendency.interpolate_hourly_pressure(Inputs(spark, data_dir).observations)


def smoothed_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to hourly pressure, resetting after outages.

    A smoothing factor of 0.2 removes the quantization noise caused by the sensor's resolution.
    """
    return tendency.smooth_hourly_pressure(Inputs(spark, data_dir).observations)


def largest_pressure_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest 24-hour pressure drops per region and year.

    Each station appears at most once per day, so a single storm's hourly readings do not dominate the ranking.
    """
    inputs = Inputs(spark, data_dir)
    return regional.find_largest_drops(inputs.observations, inputs.station_regions)


def station_pressure_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by the frequency of rapid pressure drops.

    A rapid drop is at least 0.06 inHg in three hours. Stations with fewer than 24 three-hour changes are not ranked.
    """
    inputs = Inputs(spark, data_dir)
    return regional.rank_stations(inputs.observations, inputs.station_regions)


def pressure_change_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the 24-hour pressure change per region and calendar month.

    These show whether a given drop is typical for the region and season.
    """
    inputs = Inputs(spark, data_dir)
    return regional.change_percentiles(inputs.observations, inputs.station_regions)


def local_time_pressure_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's diurnal pressure cycle by local hour.

    This atmospheric tide recurs daily regardless of the weather, so it is the baseline for small changes.
    """
    inputs = Inputs(spark, data_dir)
    return regional.diurnal_pressure_cycle(
        inputs.observations, inputs.station_regions, inputs.raw_zones
    )


def weather_after_pressure_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the rain and wind that follow falling, steady and rising pressure.

    Each hour is classified by its 3-hour change, and the outcome is measured over the next six hours.
    """
    inputs = Inputs(spark, data_dir)
    return regional.weather_after_change(inputs.observations, inputs.station_regions)


def widespread_pressure_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours when pressure fell sharply across most of a region.

    A drop observed by at least half of the stations indicates a weather event rather than a sensor fault.
    """
    inputs = Inputs(spark, data_dir)
    return regional.find_widespread_drops(inputs.observations, inputs.station_regions)
