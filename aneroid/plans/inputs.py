"""Input tables for plans."""

from pyspark.sql import DataFrame, SparkSession

from aneroid.analysis import places
from aneroid.scratch import scratch_folder
from aneroid.sources.downloads import LineTable
from aneroid.sources.streams import parquet_stream
from aneroid.warehouse import Table, Warehouse, tables

# Default periods for plans.
CURRENT_YEAR = 2024
CURRENT_MONTH = 9
LAST_YEAR = CURRENT_YEAR - 1


class Inputs:
    """Reader for input tables in a `<table>.parquet` directory layout or a warehouse."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._folder = Warehouse(spark, data_dir)
        self._snapshot = self._folder.snapshot() if self._folder.exists() else None

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema."""
        if self._snapshot:
            return self._snapshot.read(table)
        return self._spark.read.schema(table.schema).parquet(self._path(table))

    def stream(self, table: Table) -> DataFrame:
        """Read a table's Parquet files as a stream."""
        return parquet_stream(self._spark, self._path(table), table.schema)

    def trial_warehouse(self, *seed_tables: Table) -> Warehouse:
        """Create a temporary warehouse in scratch storage that references `seed_tables` without copying them."""
        warehouse = Warehouse(self._spark, scratch_folder(self._spark, "warehouse"))
        with warehouse.change() as txn:
            for table in seed_tables:
                if self._snapshot:
                    txn.borrow(table, self._snapshot)
                else:
                    txn.adopt(table, self._path(table))
        return warehouse

    @property
    def observations(self) -> DataFrame:
        """The observations table."""
        return self.read(tables.OBSERVATIONS)

    @property
    def raw(self) -> DataFrame:
        """The raw layer."""
        return self.read(tables.RAW_OBSERVATIONS)

    @property
    def locations(self) -> DataFrame:
        """The station dimension."""
        return self.read(tables.LOCATIONS)

    @property
    def regions(self) -> DataFrame:
        """The state dimension."""
        return self.read(tables.REGIONS)

    @property
    def raw_zones(self) -> DataFrame:
        """The raw time zone table."""
        return self.read(tables.RAW_TIME_ZONES)

    @property
    def station_regions(self) -> DataFrame:
        """The station-to-region mapping, with one row per station that has a region."""
        return places.station_regions(self.locations, self.regions)

    @property
    def downloads(self) -> LineTable:
        """The downloaded station files."""
        return LineTable(self._spark, self._path(tables.STATION_FILE_LINES))

    def _path(self, table: Table) -> str:
        name = f"{table.name}.parquet"
        if not self._folder.root.holds(name):
            raise FileNotFoundError(f"{self._folder.root.path} has no {name}")
        return f"{self._folder.root.path}/{name}"
