"""Readers for downloaded station files (`YEAR/STATION.csv`), stored as CSV files or as a Parquet table of lines.

Both formats expose `file_path` (relative), `line_no` and `line_text`. A file's lowest `line_no` is its header.
"""

import fnmatch
import re
from abc import ABC, abstractmethod
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    replace,
    spark_partition_id,
    substr,
    url_decode,
    when,
)

from aneroid.functions.paths import YEAR_FILE_PATTERN, is_year_file, extract_year
from aneroid.operators.joins import join_lookup
from aneroid.scratch import scratch_folder
from aneroid.sources.filesystem import Folder
from aneroid.sources.streams import file_stream, parquet_stream
from aneroid.warehouse.tables import STATION_FILE_LINES

_YEAR_FOLDER_GLOB = "[0-9]" * 4

# Listing directories is much cheaper than globbing their files. Recursive lookup disables partition discovery.
_CSV_LISTING_OPTIONS = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}

# All Spark readers skip files whose names start with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")

_PATH_RANGES = 64


class Downloads(ABC):
    """Base class for reading a download directory."""

    @abstractmethod
    def paths(self) -> DataFrame:
        """Return the distinct `file_path` values of all files, without reading their contents."""

    @abstractmethod
    def lines(self, year: int | None = None) -> DataFrame:
        """Read the lines of the `YEAR/NAME.csv` files, optionally filtered to one year."""

    @abstractmethod
    def watch(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream files as they arrive in the year directories. Use `lines_of_batch` to convert each batch to lines."""

    @abstractmethod
    def lines_of_batch(self, batch_df: DataFrame) -> DataFrame:
        """Return the lines in a micro-batch from `watch`."""

    @abstractmethod
    def lines_of_files(self, paths_df: DataFrame) -> DataFrame:
        """Read the lines of the files in `paths_df`, whose `file_path` values must be distinct."""

    @abstractmethod
    def with_empty_files(
        self, counts_df: DataFrame, year: int | None = None
    ) -> DataFrame:
        """Add a zero-filled row for each empty file to the per-`file_path` counts computed from `lines(year)`."""

    def years(self) -> list[int]:
        """Return the sorted years whose four-digit directories directly contain a CSV file."""
        path = col("file_path")
        years_df = (
            self.paths()
            .filter(is_year_file(path))
            .select(extract_year(path))
            .distinct()
        )
        return sorted(year for (year,) in years_df.collect())


class CsvFolder(Downloads):
    """A directory of CSV files, read as text so that Spark can split large files across tasks.

    Spark cannot read hidden files (names starting with a dot or an underscore), so they are read from copies in
    scratch storage. Only `watch` skips them, because these prefixes also mark files that are still being written.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        if not self._folder.exists():
            raise FileNotFoundError(f"there is no download folder {self._folder.path}")

    def paths(self) -> DataFrame:
        return self._as_table(self._folder.files())

    def lines(self, year: int | None = None) -> DataFrame:
        folders = self._year_folders(year)
        return self._read(
            folders, [path for path in self._year_files(folders) if _is_hidden(path)]
        )

    def lines_of_files(self, paths_df: DataFrame) -> DataFrame:
        # Collect the paths to the driver because Spark's reader requires a list.
        paths = sorted(paths_df.toArrow()["file_path"].to_pylist())
        return self._read(
            [path for path in paths if not _is_hidden(path)],
            list(filter(_is_hidden, paths)),
        )

    def with_empty_files(
        self, counts_df: DataFrame, year: int | None = None
    ) -> DataFrame:
        return (
            self._as_table(self._year_files(self._year_folders(year)))
            .join(counts_df, "file_path", "left")
            .fillna(0)
        )

    def watch(self, files_per_batch: int | None = None) -> DataFrame:
        reader = file_stream(self._spark, files_per_batch)
        return _with_file_metadata(
            reader.text(
                self._folder.pattern("") + _YEAR_FOLDER_GLOB, **_CSV_LISTING_OPTIONS
            ),
            self._folder,
        )

    def lines_of_batch(self, batch_df: DataFrame) -> DataFrame:
        # Each split is read in order by one task. Offset later splits so that the header gets the lowest line number.
        line_no = monotonically_increasing_id() + when(
            col("split_start") > 0, 2**62
        ).otherwise(0)
        return batch_df.select("file_path", line_no.alias("line_no"), "line_text")

    def _year_folders(self, year: int | None) -> list[str]:
        return fnmatch.filter(
            self._folder.subfolders(),
            _YEAR_FOLDER_GLOB if year is None else f"{year:04d}",
        )

    def _year_files(self, folders: list[str]) -> list[str]:
        paths = (
            f"{folder}/{name}"
            for folder in folders
            for name in self._folder.child(folder).files()
        )
        return [path for path in paths if re.fullmatch(YEAR_FILE_PATTERN, path)]

    def _as_table(self, paths: list[str]) -> DataFrame:
        return self._spark.createDataFrame(
            pa.table({"file_path": pa.array(paths, pa.string())})
        )

    def _read(self, visible_paths: list[str], hidden_paths: list[str]) -> DataFrame:
        """Read lines from `visible_paths` (files or directories) and from scratch copies of `hidden_paths`."""
        text_df = _with_file_metadata(
            self._spark.read.text(
                list(map(self._folder.pattern, visible_paths)), **_CSV_LISTING_OPTIONS
            ),
            self._folder,
        )
        if hidden_paths:
            staging_dir = Folder(self._spark, scratch_folder(self._spark, "downloads"))
            for path in hidden_paths:
                self._folder.copy_file(path, staging_dir, path.replace("/", "/copy"))
            staged_df = _with_file_metadata(
                self._spark.read.text(staging_dir.path, **_CSV_LISTING_OPTIONS),
                staging_dir,
            )
            text_df = text_df.union(
                staged_df.withColumn(
                    "file_path", replace("file_path", lit("/copy"), lit("/"))
                )
            )
        return self.lines_of_batch(text_df)


class LineTable(Downloads):
    """A Parquet table with one row per line. For streaming, each station file must arrive in a single Parquet file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def paths(self) -> DataFrame:
        return self._read().select("file_path").distinct()

    def lines(self, year: int | None = None) -> DataFrame:
        lines_df = (
            self._read()
            if year is None
            else self._read().filter(col("file_path").startswith(f"{year:04d}/"))
        )
        return self.lines_of_batch(lines_df)

    def lines_of_files(self, paths_df: DataFrame) -> DataFrame:
        # Cover the paths with a bounded number of ranges so that predicate pushdown can skip the rest of the table.
        path = col("file_path")
        partitioned_df = paths_df.repartitionByRange(_PATH_RANGES, path).withColumn(
            "run", spark_partition_id()
        )
        bounds = partitioned_df.groupBy("run").agg(F.min(path), F.max(path)).collect()
        in_range = reduce(
            or_,
            [path.between(min_path, max_path) for _, min_path, max_path in bounds],
            lit(False),
        )
        return join_lookup(
            self.lines().filter(in_range),
            paths_df,
            ["file_path"],
            "left_semi",
            spread_by="line_no",
        )

    def with_empty_files(
        self, counts_df: DataFrame, year: int | None = None
    ) -> DataFrame:
        return counts_df

    def watch(self, files_per_batch: int | None = None) -> DataFrame:
        return parquet_stream(
            self._spark, self._path, STATION_FILE_LINES.schema, files_per_batch
        )

    def lines_of_batch(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.filter(is_year_file(col("file_path")))

    def _read(self) -> DataFrame:
        return self._spark.read.schema(STATION_FILE_LINES.schema).parquet(self._path)


def open_downloads(spark: SparkSession, path: str) -> Downloads:
    """Return a `LineTable` if the path ends in `.parquet`, otherwise a `CsvFolder`."""
    return (
        LineTable(spark, path)
        if path.rstrip("/").endswith(".parquet")
        else CsvFolder(spark, path)
    )


def _is_hidden(path: str) -> bool:
    return path.rpartition("/")[2].startswith(_HIDDEN_PREFIXES)


def _with_file_metadata(text_df: DataFrame, folder: Folder) -> DataFrame:
    """Return the lines of `YEAR/NAME.csv` files with their path relative to `folder` and their split's start offset."""
    # The path is percent-encoded, but plus signs are literal. Escape them so that they are not decoded as spaces.
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    return text_df.select(
        substr(path, lit(len(folder.path.rstrip("/")) + 2)).alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    ).filter(is_year_file(col("file_path")))
