"""Audits of downloaded files and reconciliation against the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, count, count_if, lit, when

from aneroid.analysis.coverage import loaded_station_years
from aneroid.analysis.series import filter_valid_keys
from aneroid.functions.measures import ROUTINE, SYNOPTIC, is_supported_report_type
from aneroid.functions.paths import (
    extract_folder,
    is_inventoried,
    is_station_file,
    extract_station,
    extract_year,
)
from aneroid.operators.ordered import with_running_totals
from aneroid.scratch import materialize
from aneroid.sources.downloads import Downloads
from aneroid.transforms import station_files

LOAD_COUNTS = ("matching_lines", "typed_lines", "table_rows")


def manifest(paths: DataFrame) -> DataFrame:
    """List every downloaded path, with `file_year` and `station` populated for station files."""
    path = col("file_path")
    return paths.select(
        path,
        is_inventoried(path).alias("is_station_file"),
        when(is_inventoried(path), extract_folder(path)).alias("file_year"),
        when(is_inventoried(path), extract_station(path)).alias("station"),
    )


def find_unloaded_files(paths: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the station files whose station has no observations for the file's year."""
    loaded = loaded_station_years(observations).select(
        col("obs_year").cast("string").alias("file_year"), "station"
    )
    files = manifest(paths).filter("is_station_file")
    return files.join(loaded, ["file_year", "station"], "left_anti").select(
        "file_path", "file_year", "station"
    )


def audit_headers(lines: DataFrame) -> DataFrame:
    """Report each file's missing header columns and its counts of skipped, malformed and valid lines."""
    headers = station_files.read_headers(lines)
    counts = (
        station_files.split_lines(lines, headers)
        .groupBy("file_path")
        .agg(
            (count_if("skipped") - 1).alias("n_skipped"),
            count("fault").alias("n_broken"),
            (count("*") - count_if("skipped") - count("fault")).alias("n_records"),
        )
    )
    missing_cols = [
        when(col(f"{column}_at") < 0, name)
        for column, name in station_files.HEADER_NAMES.items()
    ]
    header_summary = headers.select(
        "file_path", "n_columns", concat_ws(",", *missing_cols).alias("missing_columns")
    )
    return header_summary.join(counts, "file_path")


def record_counts(downloads: Downloads, year: int) -> DataFrame:
    """Count lines containing a supported report type in each of the year's files, with running and grand totals.

    Empty files are included.
    """
    counts = (
        downloads.lines(year)
        .groupBy("file_path")
        .agg(count_if(_contains_supported_report_type()).alias("matching_lines"))
    )
    files = materialize(
        downloads.with_empty_files(counts, year).withColumn(
            "folder", extract_folder(col("file_path"))
        )
    )
    matching_lines = col("matching_lines")
    totals = files.groupBy("folder").agg(
        count("*").alias("total_files"), F.sum(matching_lines).alias("total_lines")
    )
    return (
        with_running_totals(
            files,
            "folder",
            ["file_path"],
            {"file_no": lit(1), "running_total": matching_lines},
        )
        # Safe to broadcast: four-digit years limit the totals to 10,000 rows.
        .join(broadcast(totals), "folder").select(
            "file_path",
            "file_no",
            "matching_lines",
            "running_total",
            "total_files",
            "total_lines",
        )
    )


def load_counts(downloads: Downloads, observations: DataFrame) -> DataFrame:
    """Reconcile source file record counts with table row counts per downloaded year and station.

    `matching_lines` is a quick substring count, inflated by remarks and malformed lines; `typed_lines` is the count
    after parsing.
    """
    path = col("file_path")
    counts = (
        station_files.parse_lines(downloads.lines().filter(is_station_file(path)))
        .groupBy(path)
        .agg(
            count_if(_contains_supported_report_type()).alias("matching_lines"),
            count_if(col("is_record") & is_supported_report_type()).alias(
                "typed_lines"
            ),
        )
    )
    files = downloads.with_empty_files(counts).filter(is_station_file(path))
    source_counts = materialize(
        files.withColumns(
            {"obs_year": extract_year(path), "station": extract_station(path)}
        )
    )
    table_counts = (
        loaded_station_years(filter_valid_keys(observations))
        .select("obs_year", "station", col("n_rows").alias("table_rows"))
        .join(source_counts.select("obs_year").distinct(), "obs_year", "left_semi")
    )
    difference = col("matching_lines") - col("table_rows")
    status = (
        when(path.isNull(), "no_file")
        .when(difference == 0, "match")
        .when(col("table_rows") == 0, "not_loaded")
        .otherwise("mismatch")
    )
    return (
        source_counts.join(table_counts, ["obs_year", "station"], "full")
        .fillna(0, LOAD_COUNTS)
        .select(
            "obs_year",
            "station",
            *LOAD_COUNTS,
            difference.alias("difference"),
            status.alias("status"),
        )
    )


def yearly_load_totals(counts: DataFrame) -> DataFrame:
    """Sum `load_counts` per year, adding the number of files and the number of unreconciled stations."""
    return counts.groupBy("obs_year").agg(
        count_if(col("status") != "no_file").alias("n_files"),
        count_if(col("status") != "match").alias("n_unreconciled"),
        *[F.sum(name).alias(name) for name in (*LOAD_COUNTS, "difference")],
    )


def _contains_supported_report_type() -> Column:
    return col("line_text").contains(ROUTINE) | col("line_text").contains(SYNOPTIC)
