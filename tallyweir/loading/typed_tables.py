"""Typed warehouse tables, populated by full loads or incremental appends."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tallyweir.quality.validation import rejected_lines
from tallyweir.sources import layouts
from tallyweir.sources.layouts import (
    BLOCKS,
    CONTRACTS,
    SCAMS,
    TRANSACTIONS,
    ValidationRule,
)
from tallyweir.sources.ledger import Ledger
from tallyweir.storage.files import HadoopFileSystem, join_path
from tallyweir.storage.partitioned import PartitionedTable
from tallyweir.storage.tables import AppendTable, SnapshotTable


@dataclass(frozen=True)
class _LoadSpec:
    rows: Callable[[Ledger], DataFrame]
    schema: str
    partition_by: Sequence[str] = ()
    kind: type[SnapshotTable] = SnapshotTable


_DELIVERY_SCHEMA = "line_id bigint, delivered_at timestamp"
_LOAD_SPECS = {
    "transactions": _LoadSpec(
        Ledger.transactions,
        f"{_DELIVERY_SCHEMA}, {TRANSACTIONS.schema}, month_start date",
        ["month_start"],
        PartitionedTable,
    ),
    "contracts": _LoadSpec(Ledger.contracts, f"{_DELIVERY_SCHEMA}, {CONTRACTS.schema}"),
    "blocks": _LoadSpec(
        Ledger.blocks, f"{_DELIVERY_SCHEMA}, {BLOCKS.schema}, states_base_fee boolean"
    ),
    "scams": _LoadSpec(Ledger.reports, f"{_DELIVERY_SCHEMA}, {SCAMS.schema}"),
    "quarantine": _LoadSpec(
        rejected_lines,
        "export_name string, line_id bigint, reason string, line string",
        ["export_name"],
    ),
}

TABLES = tuple(_LOAD_SPECS)


def open_table(spark: SparkSession, warehouse: str, name: str) -> SnapshotTable:
    """Open one of ``TABLES`` under the warehouse root."""
    spec = _LOAD_SPECS[name]
    return spec.kind(spark, join_path(warehouse, name), spec.schema, spec.partition_by)


def open_loaded(spark: SparkSession, warehouse: str, name: str) -> SnapshotTable:
    """Like ``open_table``, but raise ``FileNotFoundError`` if the table was never written."""
    table = open_table(spark, warehouse, name)
    if not table.next_batch_no():
        raise FileNotFoundError(f"{table.path} has not been loaded")
    return table


def load_table(ledger: Ledger, warehouse: str, name: str) -> SnapshotTable:
    """Atomically overwrite one of ``TABLES``, so that reloading does not duplicate rows."""
    df = _LOAD_SPECS[name].rows(ledger)
    table = open_table(df.sparkSession, warehouse, name)
    table.write(table.next_batch_no(), df)
    return table


def append_table(delivery: Ledger, warehouse: str, name: str, batch_no: int) -> None:
    """Append a delivery's records to an export's typed table, skipping batches already loaded."""
    df = _LOAD_SPECS[name].rows(delivery)
    table = open_table(df.sparkSession, warehouse, name)
    if isinstance(table, PartitionedTable):
        table.append(batch_no, df)
    else:
        AppendTable(table.spark, table.path, table.schema).write(batch_no, df)


class StoredLedger(Ledger):
    """A ledger backed by the typed tables, which supports column and partition pruning.

    Records are not reparsed. Checks on raw or rejected lines still require the line tables.
    """

    @classmethod
    def from_warehouse(cls, spark: SparkSession, warehouse: str) -> Self:
        return cls(lambda layout: open_loaded(spark, warehouse, layout.name).read())

    def records(self, rule: ValidationRule, *extra_integer_fields: str) -> DataFrame:
        records = self.lines(rule.layout)
        for name in (*rule.integer_fields, *extra_integer_fields):
            records = records.filter(f"{name} IS NOT NULL")
        return records

    def transactions(self, *extra_integer_fields: str) -> DataFrame:
        return self.records(layouts.TRANSACTION_RULE, *extra_integer_fields)

    def blocks(self, *extra_integer_fields: str) -> DataFrame:
        return self.records(layouts.BLOCK_RULE, *extra_integer_fields)

    def numbered_transactions(self) -> DataFrame:
        raise ValueError(
            "Only the line tables hold the transactions that were rejected"
        )


def open_ledger(spark: SparkSession, root: str) -> Ledger:
    """Open the ledger at ``root``, which may contain either line tables or typed tables."""
    names = set(HadoopFileSystem(spark, root).names(root))
    has_line_tables = any(
        f"{layout.line_table}.parquet" in names for layout in layouts.LAYOUTS
    )
    if names & set(TABLES) and not has_line_tables:
        return StoredLedger.from_warehouse(spark, root)
    return Ledger.from_tables(spark, root)
