"""Match and parse the relative paths of downloaded files. Station files are laid out as `YEAR/STATION.csv`."""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index

YEAR_FILE_PATTERN = r"[0-9]{4}/[^/]*\.csv"


def is_year_file(path: Column) -> Column:
    """Return whether the path matches `YEAR/NAME.csv`, the pattern used for ingestion."""
    return path.rlike(rf"^{YEAR_FILE_PATTERN}\z")


def is_station_file(path: Column) -> Column:
    """Return whether the path matches `YEAR/STATION.csv` with no extra dots, so the stem is usable as a station id."""
    return path.rlike(r"^[0-9]{4}/[^/.]*\.csv\z")


def is_inventoried(path: Column) -> Column:
    """Match the looser inventory pattern: any four-character folder, and `csv` as the file name's first extension."""
    return path.rlike(r"^[^/]{4}/[^/.]*\.csv(?:\.[^/]*)?\z")


def extract_folder(path: Column) -> Column:
    """Return the top-level folder name."""
    return substring_index(path, "/", 1)


def extract_year(path: Column) -> Column:
    """Parse the top-level folder name as a year."""
    return extract_folder(path).try_cast("int")


def extract_station(path: Column) -> Column:
    """Return the file name up to its first dot."""
    return substring_index(substring_index(path, "/", -1), ".", 1)
