"""Delimited text file I/O, with options that preserve strings across a write/read round trip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

# Spark reads a quoted empty field as null unless `nullValue` is set to a different string.
_NULL_SENTINEL = "\0null\0"


def read_delimited(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType,
    separator: str = ",",
) -> DataFrame:
    """Read files with a header, mapping columns by position. An empty field is null, and `""` is an empty string."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        paths, schema, sep=separator, multiLine=True, nullValue=_NULL_SENTINEL
    )


def write_delimited(df: DataFrame, output_dir: str, separator: str = ",") -> None:
    """Write `df` to a new directory as delimited files with a header."""
    df.write.options(**_CSV_OPTIONS).csv(output_dir, sep=separator)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file as `line_no` and `line_text`. Line numbers increase monotonically, with gaps in large files."""
    line_no = monotonically_increasing_id() + 1
    return spark.read.text(path).select(
        line_no.alias("line_no"), col("value").alias("line_text")
    )
