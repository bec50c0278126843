"""Descriptive models: climate clustering, seasonal temperature cycles and PCA of daily pressure curves."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    avg,
    col,
    cos,
    count,
    forall,
    hypot,
    lit,
    pmod,
    posexplode,
    sin,
    stddev_pop,
    struct,
    zip_with,
)

from aneroid.analysis.series import get_latest_versions, build_pressure_curves
from aneroid.functions.clock import MICROS_PER_DAY, to_epoch_micros, timestamp_literal
from aneroid.functions.measures import is_plausible, is_routine
from aneroid.functions.statistics import fraction_where
from aneroid.functions.units import round_half_up
from aneroid.operators.kmeans import with_clusters
from aneroid.operators.regression import fit_per_group
from aneroid.schemas import DOUBLE, INT, LONG, schema
from aneroid.scratch import materialize

# Periods of the temperature cycles in microseconds, and the time at which their phase is zero.
CYCLES = {"yearly": 1461 * MICROS_PER_DAY // 4, "daily": MICROS_PER_DAY}
CYCLE_ORIGIN = "2000-01-01 00:00:00"

_SHAPES_SCHEMA = schema(
    (("component", "hour_of_day"), INT),
    (("loading", "variance_share"), DOUBLE),
    ("n_curves", LONG),
)


def climate_types(
    observations: DataFrame, n_clusters: int = 4, min_rows: int = 100
) -> DataFrame:
    """Cluster stations with k-means on their standardised temperature, pressure variability, wind and rain.

    Clusters are numbered from 0, ordered by their smallest station id.
    """
    feature_exprs = {
        "mean_tmp": avg("tmp"),
        "std_slp": stddev_pop("slp"),
        "mean_wnd": avg("wnd"),
        "wet_share": fraction_where(col("prp") > 0),
    }
    is_complete = (
        is_plausible("tmp")
        & is_plausible("slp")
        & is_plausible("wnd")
        & is_plausible("prp")
    )
    stations = materialize(
        observations.filter(col("station").isNotNull() & is_routine() & is_complete)
        .groupBy("station")
        .agg(
            count("*").alias("n_rows"),
            *[expr.alias(name) for name, expr in feature_exprs.items()],
        )
        .filter(col("n_rows") >= min_rows)
    )
    vectors = materialize(
        stations.withColumn("vector", _standardise(stations, list(feature_exprs)))
    )
    clustered = with_clusters(vectors, "station", "vector", n_clusters)

    first_stations = (
        clustered.groupBy("cluster").agg(F.min("station").alias("first")).collect()
    )
    sorted_clusters = lit(
        [row.cluster for row in sorted(first_stations, key=lambda row: row.first)]
    ).cast("array<int>")
    cluster_id = array_position(sorted_clusters, col("cluster")).cast("int") - 1
    return clustered.select("station", *feature_exprs, cluster_id.alias("cluster"))


def seasonal_fit(
    observations: DataFrame, min_months: int = 4, min_hours: int = 8
) -> DataFrame:
    """Fit a harmonic regression to each station's temperature: an intercept plus yearly and daily sinusoids.

    A station needs values in `min_months` calendar months and `min_hours` hours of the day, and a unique solution.
    """
    elapsed_micros = to_epoch_micros(col("obs_date")) - to_epoch_micros(
        timestamp_literal(CYCLE_ORIGIN)
    )
    fourier_terms = {
        f"{cycle}_{trig_fn.__name__}": trig_fn(
            pmod(elapsed_micros, lit(period)) * (2 * math.pi / period)
        )
        for cycle, period in CYCLES.items()
        for trig_fn in (sin, cos)
    }
    coverage = [
        count("*").alias("n_values"),
        F.expr("bit_count(bit_or(shiftleft(1, month(obs_date))))").alias("n_months"),
        F.expr("bit_count(bit_or(shiftleft(1, hour(obs_date))))").alias("n_hours"),
    ]
    temperatures = (
        get_latest_versions(observations, ["tmp"])
        .filter(is_plausible("tmp"))
        .withColumns(fourier_terms)
    )
    return (
        fit_per_group(
            temperatures, "station", list(fourier_terms), "tmp", also=coverage
        )
        .filter((col("n_months") >= min_months) & (col("n_hours") >= min_hours))
        .select(
            "station",
            "n_values",
            col("intercept").alias("base_tmp"),
            *[
                hypot(f"{cycle}_sin", f"{cycle}_cos").alias(f"{cycle}_amplitude")
                for cycle in CYCLES
            ],
            "rmse",
        )
    )


def pressure_shapes(
    observations: DataFrame, n_components: int = 3, max_step: float = 0.25
) -> DataFrame:
    """Return the top principal components of complete, spike-free daily pressure curves, each centred on its mean.

    Spark sums the cross products of all curves in one pass; only the 24 by 24 covariance matrix is decomposed on the
    driver. The result is empty unless there are more than 24 curves.
    """
    value = col("value")
    hourly_stats = sorted(
        _centred_curves(observations, max_step)
        .select("curve", posexplode("curve").alias("hour_of_day", "value"))
        .groupBy("hour_of_day")
        .agg(
            count("*").alias("n_curves"),
            avg(value).alias("mean"),
            array(*[F.sum(value * col("curve")[hour]) for hour in range(24)]).alias(
                "products"
            ),
        )
        .collect()
    )
    rows = []
    if hourly_stats and (n_curves := hourly_stats[0].n_curves) > 24:
        means = np.array([row.mean for row in hourly_stats])
        covariance = np.array(
            [row.products for row in hourly_stats]
        ) / n_curves - np.outer(means, means)
        rows = [
            (*entry, n_curves)
            for entry in _principal_components(covariance, n_components)
        ]
    table = pa.table(
        {
            name: [row[i] for row in rows]
            for i, name in enumerate(_SHAPES_SCHEMA.fieldNames())
        }
    )
    return observations.sparkSession.createDataFrame(table, _SHAPES_SCHEMA)


def _standardise(df: DataFrame, feature_cols: list[str]) -> Column:
    """Return the columns' z-scores over `df` as an array. Constant columns become 0."""
    # Round first so that scaling does not amplify floating-point noise in a constant column.
    columns = [round_half_up(col(name), 10) for name in feature_cols]
    moments = df.agg(
        *[struct(avg(column), stddev_pop(column)) for column in columns]
    ).first()
    scaled = [
        (column - mean) / stddev if stddev else lit(0.0)
        for column, (mean, stddev) in zip(columns, moments)
    ]
    return array(*scaled)


def _principal_components(
    covariance: np.ndarray, n_components: int
) -> Iterator[tuple[int, int, float, float | None]]:
    """Yield (component, hour, loading, explained variance ratio). Each component's dominant loading is positive."""
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    for component in range(1, n_components + 1):
        eigenvector = eigenvectors[:, -component]
        loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
        variance_share = (
            float(eigenvalues[-component] / eigenvalues.sum())
            if eigenvalues.sum() > 0
            else None
        )
        for hour, loading in enumerate(loadings.tolist()):
            yield component, hour, loading, variance_share


def _centred_curves(observations: DataFrame, max_step: float) -> DataFrame:
    steps = zip_with(
        F.slice("slp", 1, 23),
        F.slice("slp", 2, 23),
        lambda prev, curr: F.abs(curr - prev),
    )
    return (
        build_pressure_curves(observations)
        .filter(forall(steps, lambda step: round_half_up(step) <= max_step))
        .withColumn("mean", aggregate("slp", lit(0.0), lambda acc, slp: acc + slp) / 24)
        .select(
            array(*[F.expr(f"slp[{hour}] - mean") for hour in range(24)]).alias("curve")
        )
    )
