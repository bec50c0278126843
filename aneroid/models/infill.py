"""Imputation of a station's missing hourly pressure readings from other stations."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    rint,
    sequence,
    try_divide,
    when,
)

from aneroid.analysis.neighbours import join_neighbour_curves
from aneroid.analysis.places import station_positions, with_place
from aneroid.analysis.series import build_day_curves, hourly_weather
from aneroid.functions.clock import floor_div, from_epoch_hour, timestamp_literal
from aneroid.functions.measures import PLAUSIBLE_RANGES
from aneroid.functions.units import round_half_up
from aneroid.models.training import (
    RIDGE,
    Outcome,
    first_hour,
    fit,
    in_year,
    mean_errors,
    with_prediction,
)
from aneroid.operators.proximity import nearest
from aneroid.periods import Period
from aneroid.scratch import materialize

NEIGHBOURS = 8

# The set of active stations changes, so neighbours are reselected from those reporting in each window of this many days.
# Windows are aligned to the start of the test year, so test data cannot leak into neighbour selection for training.
ROSTER_DAYS = 14

# Exponents for inverse distance weighting. Each gives one weighted mean of the neighbours; the model blends the means.
DISTANCE_POWERS = {f"near_{power}": power for power in (0, 1, 2, 4)}
MIN_DISTANCE_KM = 25.0

# Shrinkage prior: a station's offset gets half weight when it is estimated from this many hours.
OFFSET_PRIOR_HOURS = 100


def estimate_pressure(
    observations: DataFrame,
    locations: DataFrame,
    test_year: int,
    save_to: str | None = None,
) -> Outcome:
    """Estimate the pressure for every reporting hour in `test_year` of each station with known coordinates.

    A station's own pressure readings for that year are held out. The estimate is the mean of all other stations in that
    hour, plus a learned blend of the nearest neighbours' deviations from it, plus a per-station offset. The blend and
    offsets are fitted on earlier years. The metric is mean absolute error. The baseline is the other stations' mean.
    """
    history = observations.filter(
        col("obs_date") < timestamp_literal(Period(test_year).end)
    )
    examples = _build_examples(
        history, locations, first_test_day=first_hour(test_year) // 24
    )
    train_df = examples.filter(
        (col("hour") < first_hour(test_year)) & col("label").isNotNull()
    )
    model = fit(
        LinearRegression(solver="normal", regParam=RIDGE),
        train_df,
        list(DISTANCE_POWERS),
        save_to,
    )

    slp = col("slp")
    network_mean = col("network")
    prediction = col("prediction")
    offsets = materialize(
        with_prediction(model, train_df, untrained=0.0)
        .groupBy("station")
        .agg(
            (
                F.sum(col("label") - prediction) / (count("*") + OFFSET_PRIOR_HOURS)
            ).alias("offset")
        )
    )
    min_slp, max_slp = (lit(float(bound)) for bound in PLAUSIBLE_RANGES["slp"])
    estimate = least(
        greatest(
            round_half_up(network_mean + prediction + coalesce("offset", lit(0.0)), 4),
            min_slp,
        ),
        max_slp,
    )
    scored = with_prediction(
        model, examples.filter(in_year(test_year)), untrained=0.0
    ).join(offsets, "station", "left")
    metric_name = f"absolute error of pressure in {test_year}"
    errors = mean_errors(
        metric_name, scored, F.abs(estimate - slp), F.abs(network_mean - slp)
    )
    predictions = scored.select(
        "station",
        from_epoch_hour(col("hour")).alias("obs_hour"),
        slp.alias("actual_slp"),
        estimate.alias("estimated_slp"),
    )
    return Outcome(predictions, model, *errors)


def _build_examples(
    observations: DataFrame, locations: DataFrame, first_test_day: int
) -> DataFrame:
    """Build station-hour rows: the leave-one-out `network` mean, with `label` and `near_<power>` relative to it."""
    hourly = hourly_weather(observations, n_reports=count("*"))
    days = materialize(
        build_day_curves(hourly.repartition("station"), ["slp", "n_reports"])
        .transform(with_place, station_positions(locations))
        .withColumn("roster", floor_div(col("day") - first_test_day, ROSTER_DAYS))
    )
    # Integer millionths sum exactly, so a station's own value can be subtracted without leaving rounding error.
    scaled_slp = rint(col("slp") * 1e6).cast("long")
    totals = (
        _explode_reporting_hours(days)
        .groupBy("hour")
        .agg(F.sum(scaled_slp).alias("total"), count(scaled_slp).alias("n_stations"))
    )
    n_others = col("n_stations") - scaled_slp.isNotNull().cast("int")
    network_mean = col("network")
    deviations = {
        name: coalesce(col(name) - network_mean, lit(0.0)) for name in DISTANCE_POWERS
    }
    return materialize(
        _neighbour_means(days)
        .join(materialize(totals), "hour")
        .filter(n_others > 0)
        .withColumn(
            "network",
            try_divide(col("total") - coalesce(scaled_slp, lit(0)), n_others) / 1e6,
        )
        .withColumns(deviations | {"label": col("slp") - network_mean})
        .select("station", "hour", "slp", "network", "label", *deviations)
    )


def _explode_reporting_hours(days: DataFrame) -> DataFrame:
    """Explode station-days into one row per hour with a report. `slot` is the hour's index in the day's curves."""
    return (
        days.withColumn("slot", explode(sequence(lit(0), lit(23))))
        .filter(get("n_reports", "slot").isNotNull())
        .withColumns({"hour": col("day") * 24 + col("slot"), "slp": get("slp", "slot")})
    )


def _neighbour_means(days: DataFrame) -> DataFrame:
    """Return each reporting hour's `slp` and weighted neighbour means, which are null if no neighbour has a reading."""
    has_pressure = bool_or(array_max("slp").isNotNull()).alias("has_pressure")
    active_stations = materialize(
        days.groupBy("roster", col("station").alias("point"), "lat", "lon").agg(
            has_pressure
        )
    )
    neighbours = nearest(
        active_stations,
        active_stations.filter("has_pressure"),
        NEIGHBOURS,
        within=["roster"],
    )
    distance = greatest("distance_km", lit(MIN_DISTANCE_KM))
    neighbour_slp = get("theirs", "slot")

    def weighted_mean(weight: Column) -> Column:
        return F.sum(neighbour_slp * weight) / F.sum(
            when(neighbour_slp.isNotNull(), weight)
        )

    return (
        join_neighbour_curves(
            days, "slp", neighbours.withColumnRenamed("point", "station"), on=["roster"]
        )
        .withColumns(
            {name: F.pow(distance, -power) for name, power in DISTANCE_POWERS.items()}
        )
        .unionByName(days, allowMissingColumns=True)
        .repartition("station", "day")
        .transform(_explode_reporting_hours)
        .groupBy("station", "day", "hour", "slp")
        .agg(*[weighted_mean(col(name)).alias(name) for name in DISTANCE_POWERS])
    )
