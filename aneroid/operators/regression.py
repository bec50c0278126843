"""Ordinary least squares regression for many groups in a single aggregation."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, explode, sqrt, when

# A feature is treated as collinear if its residual variance, given the preceding features, is below this threshold.
_MIN_RESIDUAL_VARIANCE = 1e-13


def fit_per_group(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Fit a linear regression of `target` on `features`, with an intercept, for each key.

    The result has the key, the extra aggregates in `also`, a coefficient column named after each feature, `intercept`
    and `rmse`. Keys without a unique solution are dropped. Features should be roughly unit scale.
    Only means and covariances are shuffled; each group's normal equations are then solved with column expressions.
    """
    columns = [*features, target]
    n_features = len(features)

    def cov(i: int, j: int) -> Column:
        return col(f"_cov_{i}_{j}")

    def triu_indices(start: int):
        return combinations_with_replacement(range(start, n_features + 1), 2)

    moments = {f"_mean_{i}": avg(name) for i, name in enumerate(columns)}
    moments |= {
        f"_cov_{i}_{j}": covar_pop(columns[i], columns[j]) for i, j in triu_indices(0)
    }
    system = df.groupBy(key).agg(
        *also, *[moment.alias(name) for name, moment in moments.items()]
    )

    pivots = [
        when(cov(p, p) > _MIN_RESIDUAL_VARIANCE, cov(p, p)) for p in range(n_features)
    ]
    for p, pivot in enumerate(pivots):
        system = system.withColumns(
            {
                f"_cov_{i}_{j}": cov(i, j) - cov(p, i) * cov(p, j) / pivot
                for i, j in triu_indices(p + 1)
            }
        )
    for p in reversed(range(n_features)):
        explained = sum(cov(p, j) * col(features[j]) for j in range(p + 1, n_features))
        system = system.withColumn(
            features[p], (cov(p, n_features) - explained) / pivots[p]
        )

    intercept = col(f"_mean_{n_features}") - sum(
        col(f"_mean_{i}") * col(name) for i, name in enumerate(features)
    )
    # Drop unsolved keys with explode. A filter would be pushed down, with every expression above inlined into it.
    valid_intercept = explode(when(intercept.isNotNull(), array(intercept)))
    return (
        system.withColumn("intercept", valid_intercept)
        .withColumn("rmse", sqrt(F.abs(cov(n_features, n_features))))
        .drop(*moments)
    )
