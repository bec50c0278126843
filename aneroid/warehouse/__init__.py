"""The warehouse: declared Parquet tables under one root folder, updated through atomic commits."""

from aneroid.warehouse.commits import ConcurrentChange
from aneroid.warehouse.files import Written
from aneroid.warehouse.layout import Table
from aneroid.warehouse.store import Change, Snapshot, Warehouse

__all__ = ["Change", "ConcurrentChange", "Snapshot", "Table", "Warehouse", "Written"]
