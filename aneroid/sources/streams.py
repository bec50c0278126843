"""Streaming file sources. Files must appear atomically, for example by being moved into the source folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that reads at most `files_per_batch` files per batch, or all pending files if unset."""
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a folder of Parquet files, or a single file, with an explicit schema."""
    # Spark only accepts a single file as a glob match, so wrap the name in braces.
    parent, slash, name = str(path).rstrip("/").rpartition("/")
    return (
        file_stream(spark, files_per_batch)
        .schema(schema)
        .parquet(f"{parent}{slash}{{{name}}}")
    )
