"""Parse the lines of station files into raw reports.

Columns and their order vary between files. Spark's CSV reader maps all files to one header by position and would
silently misalign values, so each line is parsed using the header of its own file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    min_by,
    nullif,
    struct,
    when,
)

from aneroid.functions.clock import load_timestamp
from aneroid.functions.csv_lines import (
    field_at,
    field_count,
    has_unclosed_quote,
    index_of,
    split_fields,
)
from aneroid.functions.parsing import first_failed_check
from aneroid.functions.paths import extract_year
from aneroid.operators.joins import join_lookup
from aneroid.schemas import RAW_COLUMNS, REJECTED
from aneroid.scratch import materialize

HEADER_NAMES = {
    column: "DATE" if column == "obs_date" else column.upper() for column in RAW_COLUMNS
}


def find_candidate_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file, with its first line as `header` if it contains both required column names.

    Selecting each file's first line unconditionally would make Spark sort all the text. Instead, a hash aggregate
    collapses a file's non-candidate lines into one group, and only the few remaining groups are sorted.
    """
    line = col("line_text")
    is_candidate = line.contains(HEADER_NAMES["station"]) & line.contains(
        HEADER_NAMES["obs_date"]
    )
    grouped_df = lines.groupBy(
        "file_path", when(is_candidate, line).alias("header")
    ).agg(F.min("line_no").alias("line_no"))
    return grouped_df.groupBy("file_path").agg(
        min_by("header", "line_no").alias("header")
    )


def read_headers(lines: DataFrame) -> DataFrame:
    """Return each file's `header`, `n_columns` and the index of each raw column as `<column>_at` (-1 if absent)."""
    candidate_headers = materialize(find_candidate_headers(lines))
    unmatched_files = candidate_headers.filter(col("header").isNull())
    unmatched_lines = join_lookup(
        lines, unmatched_files, ["file_path"], "left_semi", spread_by="line_no"
    )
    fallback_headers = unmatched_lines.groupBy("file_path").agg(
        min_by("line_text", "line_no").alias("header")
    )
    return _with_column_indexes(candidate_headers.dropna().union(fallback_headers))


def split_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join each line to its file's row in `headers` and split it into `fields`.

    Empty lines and headers, including repeated headers, are marked `skipped`. Any other line gets a `fault` unless it
    is a complete record.
    """
    line, fields = col("line_text"), col("fields")
    is_skipped = line.isin("", col("header"))
    checks = {
        "unclosed_quote": ~has_unclosed_quote(fields),
        "field_count": field_count(fields) == col("n_columns"),
    }
    return (
        join_lookup(lines, headers, ["file_path"], spread_by="line_no")
        # Use explode so the line is split only once; a plain column would be re-evaluated by every filter.
        .withColumn("fields", explode(array(split_fields(line)))).withColumns(
            {
                "skipped": is_skipped,
                "fault": when(~is_skipped, first_failed_check(checks)),
            }
        )
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into raw columns, adding `file_year`, `is_record` and a rejection `reason` if it is invalid.

    Skipped lines are neither records nor invalid. If a file's header lacks STATION or DATE, as in an error page,
    all of its lines are invalid, including the first.
    """
    fields = col("fields")
    return (
        split_lines(
            lines, _with_column_indexes(find_candidate_headers(lines).fillna(""))
        )
        .withColumn(
            "reason", expr("if(least(station_at, obs_date_at) < 0, 'header', fault)")
        )
        .withColumns(
            {
                "file_year": extract_year(col("file_path")),
                "is_record": expr("NOT skipped AND reason IS NULL"),
            }
            | {
                column: _null_if_empty(field_at(fields, col(f"{column}_at")))
                for column in RAW_COLUMNS
            }
        )
        .select(
            "file_path", "line_text", "file_year", "is_record", "reason", *RAW_COLUMNS
        )
    )


def validate_lines(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return raw-layer rows with the load time as `landed_at`, preserving invalid lines in the `rejected` column."""
    is_invalid = col("reason").isNotNull()
    rejected_record = when(
        is_invalid, struct("file_path", "line_text", "file_year", "reason")
    )
    return (
        parse_lines(lines)
        .filter(col("is_record") | is_invalid)
        .select(
            *RAW_COLUMNS,
            "file_year",
            load_timestamp().alias("landed_at"),
            *extra_columns,
            rejected_record.alias(REJECTED),
        )
    )


def _with_column_indexes(headers: DataFrame) -> DataFrame:
    names = col("names")
    return materialize(
        headers.withColumn("names", split_fields(col("header")))
        .withColumns(
            {
                f"{column}_at": index_of(names, name)
                for column, name in HEADER_NAMES.items()
            }
        )
        .withColumn(
            "n_columns", field_count(names) + has_unclosed_quote(names).cast("int")
        )
        .drop("names")
    )


def _null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))
