"""Snapshot reads and transactional writes for the tables in a warehouse folder.

An in-place Parquet overwrite deletes before it writes, so a job failure would leave a year empty. Instead, Spark always
writes to a new folder, and a transaction commits by publishing one small file to `_commits` that lists every table's
current folders. Commits are atomic for readers, and transactions never delete files.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aneroid.schemas import check_schema
from aneroid.scratch import scratch_scope
from aneroid.sources.filesystem import Folder, NewFolder
from aneroid.warehouse.commits import Entries, commit, last_commit
from aneroid.warehouse.files import Written, read_folders, write_rows
from aneroid.warehouse.layout import Table


@dataclass(frozen=True)
class TableManifest:
    """The storage locations of a table's data.

    `folders` maps each folder to its partition. Paths inside the warehouse are relative, so it can be relocated.
    `adopted` is external Parquet data the table was initialized from; its rows in `replaced` partitions are ignored.
    """

    folders: dict[str, int] = field(default_factory=dict)
    adopted: str | None = None
    replaced: list[int] = field(default_factory=list)
    last_id: int | None = None


class Snapshot:
    """A view of the tables and job progress metadata as of one commit."""

    def __init__(self, spark: SparkSession, root: Folder, entries: Entries) -> None:
        self.spark = spark
        self.root = root
        self.entries = entries

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written or adopted."""
        return f"table/{table.name}" in self.entries

    def require(self, *tables: Table) -> None:
        """Raise if any table is missing, so a job does not overwrite valid data with an empty result."""
        if missing := [table.name for table in tables if not self.has(table)]:
            raise FileNotFoundError(
                f"{self.root.path} has no table {' or '.join(missing)}"
            )

    def stored(self, table: Table) -> TableManifest:
        """Return the table's manifest."""
        return TableManifest(**self.entries.get(f"table/{table.name}", {}))

    def note(self, name: str) -> Any:
        """Return the job metadata recorded under `name`, or None."""
        return self.entries.get(f"note/{name}")

    def partitions(self, table: Table) -> list[int]:
        """List the partitions that have folders. Adopted data may contain rows in other partitions."""
        return sorted(set(self.stored(table).folders.values()))

    def folders(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> list[str]:
        """List the full paths of the table's folders, optionally limited to `partitions`."""
        items = self.stored(table).folders.items()
        return [
            self.root.resolve(path)
            for path, partition in items
            if partitions is None or partition in partitions
        ]

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to `partitions`. A table that was never written reads as empty."""
        if partitions is None:
            return self.read_without(table, [])
        manifest = self.stored(table)
        df = read_folders(
            self.spark, table, self.folders(table, partitions), table.schema
        )
        if not manifest.adopted:
            return df
        partition_filter = table.partitioning.holds(
            sorted(set(partitions) - set(manifest.replaced))
        )
        return self._read_adopted(table).filter(partition_filter).unionByName(df)

    def read_without(self, table: Table, partitions: Collection[int]) -> DataFrame:
        """Read the table, excluding the given partitions."""
        manifest = self.stored(table)
        included = set(self.partitions(table)) - set(partitions)
        df = read_folders(
            self.spark, table, self.folders(table, included), table.schema
        )
        if not manifest.adopted:
            return df
        adopted_df = self._read_adopted(table)
        if excluded := sorted({*partitions, *manifest.replaced}):
            adopted_df = adopted_df.filter(~table.partitioning.number().isin(excluded))
        return adopted_df.unionByName(df)

    def check_files(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> None:
        """Raise `SchemaMismatch` if the table's Parquet files do not match the declared schema."""
        for path in filter(
            None, [self.stored(table).adopted, *self.folders(table, partitions)]
        ):
            check_schema(
                self.spark.read.parquet(path, mergeSchema=True).schema,
                table.schema,
                path,
            )

    def _read_adopted(self, table: Table) -> DataFrame:
        return (
            self.spark.read.schema(table.schema)
            .parquet(self.stored(table).adopted)
            .select(*table.columns)
        )


class Change(Snapshot):
    """An open transaction. It reads its own writes, which are invisible to other readers until it commits."""

    def __init__(
        self,
        spark: SparkSession,
        root: Folder,
        entries: Entries,
        created: dict[str, list[NewFolder]],
    ) -> None:
        super().__init__(spark, root, entries)
        self._made = created
        self.appended_to: dict[str, Table] = {}

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self._update(table)

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection[int] | None = None
    ) -> Written:
        """Overwrite the table or the given partitions with `df`. Target partitions that receive no rows are emptied."""
        written = self._write(table, df, len(partitions or ()))
        if partitions is not None and (
            unexpected := sorted(set(written.folders.values()) - set(partitions))
        ):
            raise ValueError(
                f"rows for {table.name} lie in partitions {unexpected}, which are not being replaced"
            )
        self.clear(table, partitions)
        self._add(table, written)
        return written

    def append(self, table: Table, df: DataFrame) -> Written:
        """Append `df` to the table. All rows may fall in a single partition, so they are salted for that case."""
        written = self._write(table, df, n_partitions=1)
        self._add(table, written)
        self.appended_to[table.name] = table
        return written

    def merge_folders(self, table: Table, folders: Collection[str]) -> None:
        """Compact the given folders into one folder per partition."""
        written = self._write(
            table, read_folders(self.spark, table, list(folders), table.schema)
        )
        items = self.stored(table).folders.items()
        self._update(
            table,
            folders={
                path: partition
                for path, partition in items
                if self.root.resolve(path) not in folders
            },
        )
        self._add(table, written)

    def clear(self, table: Table, partitions: Collection[int] | None = None) -> None:
        """Logically truncate the table or the given partitions. The data files remain on disk."""
        if partitions is None:
            self._update(table, folders={}, adopted=None, replaced=[])
            return
        manifest = self.stored(table)
        retained = {
            path: partition
            for path, partition in manifest.folders.items()
            if partition not in partitions
        }
        self._update(
            table,
            folders=retained,
            replaced=(
                sorted({*manifest.replaced, *partitions}) if manifest.adopted else []
            ),
        )

    def adopt(self, table: Table, path: str) -> None:
        """Initialize a table from existing Parquet data without copying it. The source data is never modified."""
        if self.has(table):
            raise FileExistsError(f"the warehouse already has a table {table.name}")
        self._update(table, adopted=Folder(self.spark, path).path)

    def borrow(self, table: Table, source: Snapshot) -> None:
        """Shallow-clone a table from another warehouse's snapshot. The source files are never copied or modified."""
        if source.has(table):
            source_manifest = source.stored(table)
            folders = {
                source.root.resolve(path): partition
                for path, partition in source_manifest.folders.items()
            }
            self._update(table, **asdict(source_manifest) | {"folders": folders})

    def record(self, name: str, value: Any) -> None:
        """Store a small JSON value, such as job progress, in the same commit as the data."""
        self.entries[f"note/{name}"] = value

    def _update(self, table: Table, **fields: Any) -> None:
        self.entries[f"table/{table.name}"] = asdict(self.stored(table)) | fields

    def _add(self, table: Table, written: Written) -> None:
        added = {
            path.removeprefix(f"{self.root.path}/"): partition
            for path, partition in written.folders.items()
        }
        self._update(table, folders=self.stored(table).folders | added)

    def _write(self, table: Table, df: DataFrame, n_partitions: int = 0) -> Written:
        last_id = self._last_id(table)
        target = NewFolder(self.spark, f"{self.root.path}/{table.name}")
        self._made.setdefault(table.name, []).append(target)
        written = write_rows(table, df, target, last_id, n_partitions)
        if table.serial:
            self._update(
                table, last_id=max(last_id, _max_or_zero(written.rows, table.serial))
            )
        return written

    def _last_id(self, table: Table) -> int:
        manifest = self.stored(table)
        if table.serial and manifest.adopted and manifest.last_id is None:
            return _max_or_zero(self._read_adopted(table), table.serial)
        return manifest.last_id or 0


class Warehouse:
    """A set of tables under one root folder, which the first transaction creates."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = Folder(spark, path)
        self._commits = self.root.child("_commits")
        self._made: dict[str, list[NewFolder]] = {}

    def exists(self) -> bool:
        """Return whether the warehouse has at least one commit."""
        return last_commit(self._commits)[0] > 0

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. It stays readable after later commits, unless `free` deletes its folders."""
        return Snapshot(self.spark, self.root, last_commit(self._commits)[1])

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table from the latest snapshot, optionally limited to `partitions`."""
        return self.snapshot().read(table, partitions)

    @contextmanager
    def change(self) -> Iterator[Change]:
        """Open a transaction that commits when the `with` block exits. Nothing is committed if the block raises.

        Jobs that modify different tables can run concurrently. If two modify the same table, the later commit fails.
        Scratch data materialized inside the block is deleted on exit.
        """
        base_entries = self.snapshot().entries
        change = Change(self.spark, self.root, dict(base_entries), self._made)
        with scratch_scope():
            yield change
        commit(self._commits, base_entries, change.entries)

    def free(self, table: Table) -> None:
        """Delete the table's folders that this instance wrote and that the latest snapshot does not reference.

        Call this outside any transaction. Folders from other runs are never deleted, as they may still be committed.
        """
        referenced = set(self.snapshot().folders(table))
        created = self._made.get(table.name, [])
        for folder in list(created):
            subfolders = {folder.resolve(name): name for name in folder.subfolders()}
            if referenced.isdisjoint([folder.path, *subfolders]):
                folder.remove()
                created.remove(folder)
            else:
                for path in subfolders.keys() - referenced:
                    folder.remove(subfolders[path])

    def unused_folders(self, table: Table) -> list[str]:
        """List the table's superseded or uncommitted folders. They are safe to delete while no job is running."""
        table_root = self.root.child(table.name)
        paths = []
        for folder in map(table_root.child, table_root.subfolders()):
            paths += [folder.resolve(name) for name in folder.subfolders()] or [
                folder.path
            ]
        return sorted(set(paths) - set(self.snapshot().folders(table)))


def _max_or_zero(df: DataFrame, column: str) -> int:
    return df.agg(F.max(column)).first()[0] or 0
