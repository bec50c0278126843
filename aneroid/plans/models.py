"""Machine learning plans. Predictive models train on the years before `year` and log their error on that year.

Models are saved to `save_to`, which defaults to a new directory under `spark.aneroid.outputDir`.
"""

from pyspark.sql import DataFrame, SparkSession

from aneroid.models import forecasts, infill, profiles
from aneroid.plans.inputs import CURRENT_YEAR, Inputs
from aneroid.scratch import output_folder


def predict_rain(
    spark: SparkSession,
    data_dir: str,
    year: int = CURRENT_YEAR,
    save_to: str | None = None,
) -> DataFrame:
    """Train and save a model, then predict the probability of rain within three hours per station-hour of `year`.

    The improvement over the base rate of rain measures the predictive power of pressure and current weather.
    """
    return forecasts.predict_rain(
        Inputs(spark, data_dir).observations, year, _folder(spark, save_to)
    ).predictions


def forecast_pressure_change(
    spark: SparkSession,
    data_dir: str,
    year: int = CURRENT_YEAR,
    save_to: str | None = None,
) -> DataFrame:
    """Train and save a model, then forecast the 6-hour pressure change per station-hour of `year`.

    Features use only the station's own reports up to the end of that hour.
    """
    observations = Inputs(spark, data_dir).observations
    return forecasts.forecast_pressure_change(
        observations, year, _folder(spark, save_to)
    ).predictions


def estimate_missing_pressure(
    spark: SparkSession,
    data_dir: str,
    year: int = CURRENT_YEAR,
    save_to: str | None = None,
) -> DataFrame:
    """Estimate each station's hourly pressure in `year` from the other stations.

    Estimates can be used to impute missing readings. Where an actual value exists, it shows the estimation error.
    """
    inputs = Inputs(spark, data_dir)
    return infill.estimate_pressure(
        inputs.observations, inputs.locations, year, save_to
    ).predictions


def cluster_station_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four climate types.

    Stations in the same cluster are comparable, even across regions.
    """
    return profiles.climate_types(Inputs(spark, data_dir).observations)


def seasonal_temperature_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each station's annual and diurnal temperature cycles.

    The amplitudes make seasonality comparable between stations whose records cover different days.
    """
    return profiles.seasonal_fit(Inputs(spark, data_dir).observations)


def daily_pressure_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three principal components of the daily pressure curve.

    Components are fitted on all complete station-days and returned with their explained variance ratios.
    """
    return profiles.pressure_shapes(Inputs(spark, data_dir).observations)


def _folder(spark: SparkSession, chosen: str | None) -> str:
    return chosen or f"{output_folder(spark, 'model')}/pipeline"
