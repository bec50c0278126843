"""Aggregate functions that Spark lacks, or whose built-in versions raise an error on degenerate groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    covar_pop,
    sqrt,
    try_divide,
    var_pop,
    when,
)


def fraction_where(condition: Column) -> Column:
    """Return the fraction of a group's rows that meet the condition, treating null as false."""
    return count_if(condition) / count("*")


def _both_vary(x: Column, y: Column) -> Column:
    # Min and max are exact, whereas floating-point error can give a constant column a slightly positive variance.
    return (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    return when(
        _both_vary(x, y), try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    )


def slope(x: Column, y: Column) -> Column:
    """Return the least-squares slope of `y` on `x` for non-null columns, or null if either is constant."""
    return when(_both_vary(x, y), try_divide(covar_pop(x, y), var_pop(x)))
