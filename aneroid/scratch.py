"""Working storage that outlives any executor, kept in the shared folder named by `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from aneroid.sources.filesystem import Folder, TemporaryFolder

OUTPUT_FOLDER_SETTING = "spark.aneroid.outputDir"

_active_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_folder(context)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory in shared storage, deleted when the `scratch_scope` or the application ends."""
    folder = TemporaryFolder(spark, shared_folder(spark), f"aneroid-{purpose}")
    if scope := _active_scope.get():
        scope.callback(folder.close)
    return folder.path


def output_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for models and other plan output, temporary unless `spark.aneroid.outputDir` is set."""
    if output_dir := spark.conf.get(OUTPUT_FOLDER_SETTING, None):
        return Folder(spark, output_dir).child(f"{purpose}-{uuid.uuid4().hex}").path
    return scratch_folder(spark, purpose)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit, so they do not accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_active_scope.reset, _active_scope.set(scope))
        yield


def materialize(
    df: DataFrame,
    options: dict[str, str] | None = None,
    buckets: tuple[int, str] | None = None,
) -> DataFrame:
    """Write `df` to a scratch table with the given Parquet writer options and read it back, so it is computed once.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer accurate size
    statistics for choosing between a broadcast join and a shuffle join.

    `buckets` is a `(bucket count, bucket column)` pair. Tables with the same bucket count can be joined or cogrouped
    on their bucket columns without a shuffle.
    """
    spark = df.sparkSession
    writer = df.write.options(**options or {})
    path = scratch_folder(spark, "step")
    if not buckets:
        writer.parquet(path, mode="append")
        return spark.read.schema(df.schema).parquet(path)
    # Bucketing metadata exists only in the catalog. The table can be dropped once resolved; its files remain.
    table_name = f"aneroid_step_{uuid.uuid4().hex}"
    writer.bucketBy(*buckets).saveAsTable(table_name, "parquet", path=path)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@cache
def _local_folder(context: SparkContext) -> str:
    return TemporaryFolder(
        context, Path(tempfile.gettempdir()).as_uri(), "aneroid"
    ).path
