"""Helpers for building test data and comparing results."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aneroid.operators.joins import BROADCAST_BYTES_SETTING
from aneroid.operators.skew import MIN_SLICE_ROWS_SETTING, TASK_ROWS_SETTING
from aneroid.plans import sql
from aneroid.schemas import RAW_COLUMNS
from aneroid.warehouse import Table, Warehouse, tables

INPUT_TABLES = (
    tables.OBSERVATIONS,
    tables.RAW_OBSERVATIONS,
    tables.STATION_FILE_LINES,
    tables.STATION_HISTORY,
    tables.LOCATIONS,
    tables.REGIONS,
    tables.REGION_LINES,
    tables.RAW_TIME_ZONES,
    tables.WATCHED_STATIONS,
)

CSV_HEADER = "STATION,DATE,SOURCE,REPORT_TYPE,WND,CIG,VIS,TMP,DEW,SLP,AA1"

STATION_HISTORY_ROW = {
    **{
        "usaf": "000000",
        "wban": "00001",
        "station_name": "ONE",
        "ctry": "XU",
        "state": "AA",
        "icao": "",
    },
    **{
        "lat": "+40.000",
        "lon": "-100.000",
        "elev_m": "+1375.0",
        "begin_date": "20000229",
        "end_date": "20241002",
    },
}

# Spark settings that force the large-table code paths on just a few thousand rows.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_BYTES_SETTING: "0",
    MIN_SLICE_ROWS_SETTING: "64",
    TASK_ROWS_SETTING: "500",
}


class SimulatedJobFailure(Exception):
    """Raised to simulate a job failing before it completes."""


def at(text: str) -> datetime:
    """Parse an ISO 8601 timestamp."""
    return datetime.fromisoformat(text)


def make_raw_report(obs_date: str | None = "2024-09-03T01:53:00", **changes) -> dict:
    """Build a well-formed raw report, with optional field overrides."""
    return {
        "station": "00000000001",
        "obs_date": obs_date,
        "source": "7",
        "report_type": "FM-15",
        "wnd": "160,1,N,0046,1",
        "cig": "22000,1,9,N",
        "vis": "016093,1,9,9",
        "tmp": "+0150,1",
        "dew": "-0100,1",
        "slp": "10154,1",
        "aa1": "01,0025,9,5",
        "file_year": 2024,
        "landed_at": at("2024-09-03 02:10"),
    } | changes


def make_observation(
    observation_id: int, obs_date: datetime | str | None, **changes
) -> dict:
    """Build a plausible routine observation, with optional field overrides."""
    return {
        "id": observation_id,
        "station": "00000000001",
        "obs_date": at(obs_date) if isinstance(obs_date, str) else obs_date,
        "source": "7",
        "report_type": "FM-15",
        **{
            "wnd": 5.0,
            "cig": 13.67,
            "vis": 10.0,
            "tmp": 60.0,
            "dew": 40.0,
            "slp": 30.0,
            "prp": 0.0,
        },
        "loaded_at": at("2024-09-20"),
    } | changes


def csv_line(report: dict) -> str:
    """Format a raw report as a CSV line in `CSV_HEADER` column order."""
    return ",".join(
        "" if report[name] is None else f'"{report[name]}"' for name in RAW_COLUMNS
    )


def make_arrow_table(schema: StructType, rows: Iterable[dict | Sequence]) -> pa.Table:
    """Build an Arrow table with the given schema from dicts or tuples. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.fieldNames(), row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, table_or_ddl: Table | str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Build a DataFrame using the schema of a table or a DDL string."""
    schema = (
        StructType.fromDDL(table_or_ddl)
        if isinstance(table_or_ddl, str)
        else table_or_ddl.schema
    )
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_parquet(path: Path, table: Table, rows: Iterable[dict | Sequence]) -> str:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table.schema, rows), path)
    return str(path)


def write_inputs(folder: Path, **rows: Iterable[dict | Sequence]) -> str:
    """Write every input table to the folder. Tables not passed in are written empty."""
    for table in INPUT_TABLES:
        write_parquet(folder / f"{table.name}.parquet", table, rows.get(table.name, []))
    return str(folder)


def write_files(folder: Path, files: dict[str, list[str]]) -> str:
    """Write text files from a mapping of relative path to lines."""
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def overwrite_table(
    warehouse: Warehouse, table: Table, rows: Iterable[dict | Sequence]
) -> None:
    """Overwrite a warehouse table with the given rows."""
    with warehouse.change() as txn:
        txn.replace(table, make_df(warehouse.spark, table, rows))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the DataFrame's largest partition."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    table = _to_arrow(result)
    return sort_rows(
        zip(*[table[name].to_pylist() for name in columns or range(table.num_columns)])
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first, rounding doubles in the sort key so floating-point noise does not affect order."""

    def sort_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, round(value, 6))
        return (0, 0) if value is None else (1, value)

    return sorted(
        (tuple(row) for row in rows), key=lambda row: [sort_key(value) for value in row]
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates, with a tolerance of 1e-9 for doubles."""

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
                math.isnan(a) and math.isnan(b)
            )
        return a == b

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def distance_km(a: Sequence[float], b: Sequence[float]) -> float:
    """Return the great-circle distance between two (lat, lon) points, computed from the chord length."""

    def to_unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    chord = math.dist(
        to_unit_vector(*map(math.radians, a)), to_unit_vector(*map(math.radians, b))
    )
    return 2 * 6371 * math.asin(min(1.0, chord / 2))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[Sequence[int]]
) -> list[list[int]]:
    """Return the graph's connected components as sorted lists of nodes."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return sorted(
        sorted(component)
        for node, component in components.items()
        if node == min(component)
    )


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
        )
    return connection


def run_duckdb_query(query: str, data_dir: str | Path) -> list[tuple]:
    """Run a DuckDB query and return its sorted rows. The query may reference the plans' shared CTEs."""
    return sort_rows(
        connect_duckdb(data_dir).execute(sql.with_shared_ctes(query)).fetchall()
    )


def assert_matches_sql(
    result: DataFrame | pa.Table, plan_name: str, data_dir: str | Path
) -> None:
    """Assert that a result's columns and rows match the plan's reference SQL run on the tables in `data_dir`."""
    connection = connect_duckdb(data_dir)
    expected = connection.execute(sql.load_statement(plan_name)).fetchall()
    actual = _to_arrow(result)
    assert (
        expected
    ), f"the tables give {plan_name} no rows, so the comparison would show nothing"
    assert actual.column_names == [column[0] for column in connection.description]
    assert_same_rows(collect_sorted_rows(actual), expected)


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()
