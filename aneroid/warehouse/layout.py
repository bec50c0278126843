"""Table definitions and on-disk partitioning schemes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    day,
    dayofyear,
    lit,
    pmod,
    weekofyear,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from aneroid.functions.clock import timestamp_literal, year_month
from aneroid.periods import Period

MIN_STATION_BUCKETS = 16


@dataclass(frozen=True)
class Partitioning:
    """A scheme that maps each row to an integer partition, which can be read and overwritten independently.

    If `salt` is set (a hash shared by rows that belong in the same file), rows are shuffled into evenly sized files.
    Otherwise they are written without a shuffle, which suits data that is already clustered.

    `span` maps a min and max partition value to a coarser range predicate that can be pushed down to a Parquet scan.
    """

    label: str
    number: Callable[[], Column]
    salt: Callable[[], Column] | None = None
    span: Callable[[int, int], Column] | None = None

    def holds(self, partitions: Sequence[int]) -> Column:
        """Return a predicate matching rows in `partitions`, for data not yet partitioned by this scheme."""
        predicate = self.number().isin(list(partitions))
        return (
            self.span(min(partitions), max(partitions)) & predicate
            if self.span and partitions
            else predicate
        )


@dataclass(frozen=True)
class Table:
    """A table's schema and storage layout.

    `order` is the sort order within each file, which enables data skipping via Parquet statistics. `serial` names a
    surrogate key column whose nulls are filled with new, higher ids on write. If `separator` is set, the table is
    stored as delimited text with a header instead of Parquet.
    """

    name: str
    schema: StructType
    partitioning: Partitioning | None = None
    order: tuple[str, ...] = ()
    serial: str | None = None
    separator: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return self.schema.fieldNames()


def by_month_of(column: str) -> Partitioning:
    """Partition by month (e.g. 202409), with null timestamps in partition 0. Requires a `station` column."""

    def hash_station_week() -> Column:
        return xxhash64("station", weekofyear(column))

    def build_range_filter(min_month: int, max_month: int) -> Column:
        if min_month <= 0 or max_month > 999912:
            return lit(True)
        first = Period(*divmod(min_month, 100))
        last = Period(*divmod(max_month, 100))
        return (col(column) >= timestamp_literal(first.start)) & (
            col(column) < timestamp_literal(last.end)
        )

    return Partitioning(
        "year_month",
        lambda: year_month(col(column)),
        hash_station_week,
        build_range_filter,
    )


def by_month_clustered_by_region_day(column: str) -> Partitioning:
    """Partition like `by_month_of`, but cluster rows into files by `region` and day."""
    return replace(by_month_of(column), salt=lambda: xxhash64("region", day(column)))


def by_year_of(column: str) -> Partitioning:
    """Partition by the year of a non-null timestamp column."""
    return Partitioning("year", lambda: year(column), lambda: dayofyear(column))


def by_day_of(column: str) -> Partitioning:
    """Partition by the day (e.g. 20240903) of a non-null timestamp column. Requires a `station` column."""
    return Partitioning(
        "day",
        lambda: year_month(col(column)) * 100 + day(column),
        lambda: xxhash64("station"),
    )


def by_station(n_buckets: int = MIN_STATION_BUCKETS) -> Partitioning:
    """Hash-partition by station into `n_buckets` buckets.

    Uses Spark's shuffle hash, so after a window partitioned by station each task holds only a few buckets and can
    write them directly. It holds just one if the shuffle partition count is a multiple of `n_buckets`.
    """
    return Partitioning(
        "station_bucket", lambda: pmod(F.hash("station"), lit(n_buckets))
    )


BY_FILE_YEAR = Partitioning("year", lambda: col("file_year"))
