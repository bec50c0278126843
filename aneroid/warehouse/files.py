"""Write DataFrames to new folders using a table's storage layout, and read them back."""

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
)
from pyspark.sql.types import StructType

from aneroid.operators.skew import shuffle_partitions
from aneroid.schemas import REJECTED, check_schema
from aneroid.sources.delimited import read_delimited, write_delimited
from aneroid.sources.filesystem import Folder
from aneroid.warehouse.layout import Table

_DEFAULT_PARTITION = 0
_REJECTS_PARTITION = -1


@dataclass
class Written:
    """The result of a write. `folders` maps each folder of accepted rows to its partition."""

    spark: SparkSession
    table: Table
    schema: StructType
    folders: dict[str, int]
    reject_folders: list[str]

    @cached_property
    def rows(self) -> DataFrame:
        """The rows written to the table, including any columns outside the declared schema."""
        return read_folders(
            self.spark, self.table, list(self.folders), self.schema
        ).drop(REJECTED)

    @cached_property
    def rejects(self) -> DataFrame:
        """The flattened `rejected` struct. Rows where it is non-null are excluded from the table."""
        return read_folders(
            self.spark, self.table, self.reject_folders, self.schema
        ).select(f"{REJECTED}.*")


def read_folders(
    spark: SparkSession, table: Table, folders: list[str], schema: StructType
) -> DataFrame:
    """Read the given folders of a table. Return an empty DataFrame if `folders` is empty."""
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    if table.separator:
        return read_delimited(spark, folders, schema, table.separator)
    return spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)


def write_rows(
    table: Table, df: DataFrame, target: Folder, last_id: int, n_partitions: int
) -> Written:
    """Write `df` to the new folder `target`, filling nulls in the serial column with ids above `last_id`.

    `n_partitions` is the expected number of table partitions in `df`, or 0 if unknown.
    """
    check_schema(df.schema, table.schema, f"rows for {table.name}")
    df = df.select(
        *table.columns, *[name for name in df.columns if name not in table.columns]
    )
    output_df = _repartition_for_write(table, df, n_partitions)
    if table.serial:
        # Assign ids in the write tasks, after the last shuffle, so a task retry cannot produce duplicate ids.
        new_id = monotonically_increasing_id() + (last_id + 1)
        output_df = output_df.withColumn(table.serial, coalesce(table.serial, new_id))

    folders = {_DEFAULT_PARTITION: target.path}
    if table.separator:
        write_delimited(output_df, target.path, table.separator)
    elif table.partitioning:
        output_df.write.partitionBy(table.partitioning.label).parquet(target.path)
        folders = {
            int(name.partition("=")[2]): f"{target.path}/{name}"
            for name in target.subfolders()
        }
    else:
        output_df.write.parquet(target.path)
    rejects = [folders.pop(_REJECTS_PARTITION)] if _REJECTS_PARTITION in folders else []
    return Written(
        df.sparkSession,
        table,
        df.schema,
        {path: partition for partition, path in folders.items()},
        rejects,
    )


def _repartition_for_write(table: Table, df: DataFrame, n_partitions: int) -> DataFrame:
    """Distribute and sort rows according to the table's partitioning.

    Data that spans only a few partitions is salted, so even a single month is written with full parallelism. The
    rebalance hint then coalesces small shuffle partitions and splits skewed ones to produce evenly sized files.
    """
    if not table.partitioning:
        return df
    partition_col = table.partitioning.label
    partition_expr = table.partitioning.number()
    if REJECTED in df.columns:
        partition_expr = when(col(REJECTED).isNull(), partition_expr).otherwise(
            _REJECTS_PARTITION
        )
    df = df.withColumn(partition_col, partition_expr)
    if table.partitioning.salt:
        n_salt_buckets = (
            math.ceil(2 * shuffle_partitions(df.sparkSession) / n_partitions)
            if n_partitions
            else 1
        )
        salted_df = df.withColumn(
            "_salt", pmod(table.partitioning.salt(), lit(n_salt_buckets))
        )
        df = salted_df.hint("rebalance", partition_col, "_salt").drop("_salt")
    return df.sortWithinPartitions(partition_col, *table.order)
