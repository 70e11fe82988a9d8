"""Time-indexed Parquet tables: specs, appends, upserts, schema evolution and retention."""

from tidegauge.tables.spec import Mode, TableSpec
from tidegauge.tables.table import Table
from tidegauge.tables.warehouse import Warehouse

__all__ = ["Mode", "Table", "TableSpec", "Warehouse"]
