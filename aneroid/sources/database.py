"""JDBC access to a relational database. The driver JAR must be on Spark's classpath."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from aneroid.scratch import scratch_folder

SETTINGS_PREFIX = "spark.aneroid.database."

# Cap concurrent connections by default so that a large cluster stays within typical database connection limits.
_DEFAULT_WRITE_OPTIONS = {"batchsize": "10000", "numPartitions": "32"}

_MAX_INDEXABLE_LENGTH = 255

# The embedded Derby database cannot store infinity or NaN. They are written as these sentinels and restored on read.
_DERBY_NON_FINITE_SENTINELS = {
    math.inf: 1.7e308,
    -math.inf: -1.7e308,
    math.nan: 1.79e308,
}


@dataclass(frozen=True)
class Database:
    """A database client configured with a JDBC `url` and Spark JDBC options, such as user and password."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        jvm_tz = self.spark._jvm.java.time.ZoneId.systemDefault().normalized().getId()
        if jvm_tz != "Z":
            raise RuntimeError(
                f"JDBC would shift times by Java's zone {jvm_tz}; run Spark with -Duser.timezone=UTC"
            )

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database | None":
        """Build a client from the session's `spark.aneroid.database.*` settings, or return None if `url` is unset."""
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        url = settings.pop("url", None)
        return cls(spark, url, settings) if url else None

    @classmethod
    def for_trial(cls, spark: SparkSession) -> "Database":
        """Create a temporary database with Spark's embedded Derby engine, accessible only from this process."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"executors cannot reach an embedded database; set {SETTINGS_PREFIX}url"
            )
        folder = scratch_folder(spark, "database").removeprefix("file:")
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{folder}/derby.log"
        )
        return cls(spark, f"jdbc:derby:{folder}/weather;create=true")

    def read(self, table: str, predicates: Sequence[str] | None = None) -> DataFrame:
        """Read a table or aliased subquery. Optional `predicates` are disjoint SQL conditions, one per partition."""
        options = {**self.options, "preferTimestampNTZ": "true", "fetchsize": "10000"}
        df = self.spark.read.jdbc(
            self.url,
            table,
            predicates=list(predicates) if predicates else None,
            properties=options,
        )
        return df.replace(
            list(_DERBY_NON_FINITE_SENTINELS.values()),
            list(_DERBY_NON_FINITE_SENTINELS),
            self._finite_only(df),
        )

    def value(self, agg_expr: str, table: str) -> int:
        """Push an integer aggregate down to the database and return the result, or 0 if it is null."""
        return int(
            self.read(f'(SELECT {agg_expr} AS "figure" FROM {table}) figures').first()[
                0
            ]
            or 0
        )

    def read_in_parallel(self, table: str, partition_col: str) -> DataFrame:
        """Read a table in parallel over ranges of the integer `partition_col`, within the write connection limit."""
        lower_bound, upper_bound = (
            self.value(f'{agg_func}("{partition_col}")', table)
            for agg_func in ("MIN", "MAX")
        )
        max_connections = int(
            {**_DEFAULT_WRITE_OPTIONS, **self.options}["numPartitions"]
        )
        stride = (upper_bound - lower_bound) // min(
            max_connections, self.spark.sparkContext.defaultParallelism
        ) + 1
        starts = range(lower_bound, upper_bound + 1, stride)
        return self.read(
            table,
            [
                f'"{partition_col}" BETWEEN {start} AND {start + stride - 1}'
                for start in starts
            ],
        )

    def create(
        self, table: str, template_df: DataFrame, indexable_cols: Sequence[str] = ()
    ) -> None:
        """Create an empty table. `indexable_cols` use VARCHAR because some databases cannot index unbounded text."""
        column_types = ", ".join(
            f"{name} VARCHAR({_MAX_INDEXABLE_LENGTH})" for name in indexable_cols
        )
        options = (
            {**self.options, "createTableColumnTypes": column_types}
            if column_types
            else dict(self.options)
        )
        template_df.limit(0).write.jdbc(self.url, table, "error", options)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows in parallel, creating the table if needed. Task retries may write duplicate rows."""
        encoded_df = df.replace(
            _DERBY_NON_FINITE_SENTINELS, subset=self._finite_only(df)
        )
        encoded_df.write.jdbc(
            self.url, table, "append", {**_DEFAULT_WRITE_OPTIONS, **self.options}
        )

    def rename(self, table: str, new_name: str) -> None:
        """Rename a table, dropping any existing table named `new_name` in the same transaction."""
        rename_template = (
            "RENAME TABLE {} TO {}" if self._is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        drop_statements = [f"DROP TABLE {new_name}"] if self.has_table(new_name) else []
        self.transact(*drop_statements, rename_template.format(table, new_name))

    def has_table(self, table: str) -> bool:
        """Return whether a table with this unquoted name exists in the connection's schema."""
        with self._catalog_entry(table) as (metadata, identifier):
            return metadata.getTables(*identifier, None).next()

    def has_index(self, table: str, column: str) -> bool:
        """Return whether the table has an index whose leading column is `column`."""
        with self._catalog_entry(table) as (metadata, identifier):
            index_info = metadata.getIndexInfo(*identifier, False, True)
            while index_info.next():
                if (
                    index_info.getString("COLUMN_NAME"),
                    index_info.getInt("ORDINAL_POSITION"),
                ) == (column, 1):
                    return True
            return False

    def transact(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _finite_only(self, df: DataFrame) -> list[str]:
        return [
            name for name, dtype in df.dtypes if dtype == "double" and self._is_derby
        ]

    @contextmanager
    def _catalog_entry(
        self, table: str
    ) -> Iterator[tuple[JavaObject, tuple[str, str, str]]]:
        """Yield the JDBC `DatabaseMetaData` and the table's `(catalog, schema, name)` identifier."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            table_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            yield metadata, (
                connection.getCatalog(),
                connection.getSchema(),
                table_name,
            )

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        """Yield a raw JDBC connection for statements that the DataFrame API cannot execute."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.options))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection
