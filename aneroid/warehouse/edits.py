"""Row-level table operations that read and rewrite only the affected partitions."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from aneroid.functions.clock import load_timestamp
from aneroid.operators.joins import join_null_safe
from aneroid.scratch import materialize
from aneroid.sources.filesystem import Folder
from aneroid.warehouse.layout import Table
from aneroid.warehouse.store import Change, Snapshot


def with_load_metadata(table: Table, df: DataFrame) -> DataFrame:
    """Add the load timestamp and a null surrogate key for the warehouse to assign."""
    return df.withColumns(
        {table.serial: lit(None).cast("long"), "loaded_at": load_timestamp()}
    )


def get_affected_partitions(table: Table, df: DataFrame) -> list[int] | None:
    """Return the partitions that `df` maps to, or None if unpartitioned. They are date-based, so the list is small."""
    if not table.partitioning:
        return None
    return sorted(
        partition
        for (partition,) in df.select(table.partitioning.number()).distinct().collect()
    )


def read_time_range(
    snapshot: Snapshot, table: Table, df: DataFrame, time_column: str = "obs_date"
) -> DataFrame:
    """Read the stored rows between the min and max `time_column` of `df` in each partition. Times must be non-null.

    The scan skips all other files using their statistics, so a batch of recent reports does not read the whole month.
    """
    bounds = [F.min(time_column).cast("string"), F.max(time_column).cast("string")]
    time_ranges = df.groupBy(table.partitioning.number()).agg(*bounds).collect()
    predicates = [
        f"{time_column} BETWEEN TIMESTAMP_NTZ '{start}' AND TIMESTAMP_NTZ '{end}'"
        for _, start, end in time_ranges
    ]
    return snapshot.read(table, [partition for partition, *_ in time_ranges]).filter(
        " OR ".join(predicates) or "false"
    )


def upsert(
    change: Change, table: Table, df: DataFrame, key_columns: Sequence[str]
) -> None:
    """Upsert `df` into `table` on `key_columns`. Keys must be unique and determine the partition.

    Only partitions that contain a matching row are rewritten; the others are appended to.
    """
    if change.has(table):
        df = materialize(df)
        matched_df = join_null_safe(
            change.read(table, get_affected_partitions(table, df)),
            df,
            key_columns,
            "left_semi",
        )
        partitions = get_affected_partitions(table, matched_df)
        df = join_null_safe(
            change.read(table, partitions), df, key_columns, "left_anti"
        ).unionByName(df)
        change.clear(table, partitions)
    change.append(table, df)


def append_idempotently(change: Change, table: Table, df: DataFrame) -> None:
    """Append the rows of `df` not already in the table (EXCEPT ALL semantics), so rerunning a job adds nothing."""
    df = df.select(*table.columns)
    change.append(
        table,
        (
            df.exceptAll(change.read(table, get_affected_partitions(table, df)))
            if change.has(table)
            else df
        ),
    )


def compact_small_folders(change: Change, table: Table, max_folders: int) -> None:
    """Compact each partition that has more than `max_folders` folders to bring it within that limit.

    The smallest folders are merged, along with any folder no larger than all smaller ones combined. This avoids
    rewriting a large folder until an equal amount of data has accumulated in smaller ones.
    """
    paths_to_merge = set()
    for partition, folder_count in Counter(
        change.stored(table).folders.values()
    ).items():
        if folder_count > max_folders:
            folders_by_size = sorted(
                (Folder(change.spark, path).size(), path)
                for path in change.folders(table, [partition])
            )
            sizes = [size for size, _ in folders_by_size]
            mergeable_indexes = [
                index for index, size in enumerate(sizes) if size <= sum(sizes[:index])
            ]
            paths_to_merge.update(
                path
                for _, path in folders_by_size[
                    : max([folder_count - max_folders, *mergeable_indexes]) + 1
                ]
            )
    if paths_to_merge:
        change.merge_folders(table, paths_to_merge)
