"""Load jobs as queries that populate a scratch table from line tables and return its contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.loading.current_transactions import CurrentTransactions
from tallyweir.loading.deliveries import (
    cut_backlog,
    delivery_quarter,
    even_deliveries,
    write_yearly_exports,
    yearly_deliveries,
)
from tallyweir.loading.landing import land_delivery, landed_lines
from tallyweir.loading.monthly_totals import MonthlyTotals
from tallyweir.loading.repairs import repair_quarantine
from tallyweir.loading.scam_history import ScamHistory
from tallyweir.loading.settlement import SettledLedger
from tallyweir.loading.typed_tables import load_table, open_ledger, open_table
from tallyweir.session import run_concurrently
from tallyweir.sources.layouts import LAYOUTS, Layout
from tallyweir.sources.ledger import Ledger
from tallyweir.sources.lines import read_line_table
from tallyweir.storage.files import HadoopFileSystem, join_path
from tallyweir.storage.scratch import scratch_folder, temporary_folder


def _load(spark: SparkSession, root: str, table_name: str) -> DataFrame:
    """Load a table and return its records with line IDs, dropping columns only used downstream."""
    table = load_table(
        Ledger.from_tables(spark, root), scratch_folder(spark), table_name
    )
    return table.read().drop("delivered_at", "states_base_fee")


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Load the valid transactions into a typed table partitioned by month."""
    return _load(spark, root, "transactions")


def clean_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Load the contract listings into a typed table."""
    return _load(spark, root, "contracts")


def clean_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Load the blocks into a typed table."""
    return _load(spark, root, "blocks")


def clean_scams(spark: SparkSession, root: str) -> DataFrame:
    """Load the scam reports into a typed table."""
    return _load(spark, root, "scams")


def quarantine_rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine lines that any job would reject, with the rejection reason, for later repair."""
    return _load(spark, root, "quarantine")


def upsert_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the yearly deliveries into a table holding the latest record per transaction."""
    current = CurrentTransactions(spark, scratch_folder(spark))
    backlog = (
        Ledger.from_tables(spark, root).transactions().select(*current.input_columns)
    )
    for year, batch in yearly_deliveries(backlog):
        current.apply(year, batch)
    return current.read()


def scam_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Build the history of each scam listing's category and status from successive reports."""
    history = ScamHistory(spark, scratch_folder(spark))
    for batch_no, batch in even_deliveries(
        Ledger.from_tables(spark, root).reports(), periods=2
    ):
        history.apply(batch_no, batch)
    return history.read()


def refresh_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Update the monthly totals from each yearly delivery and return the change log."""
    totals = MonthlyTotals(spark, scratch_folder(spark))
    backlog = Ledger.from_tables(spark, root).transactions()
    for year, batch in yearly_deliveries(
        backlog.select("delivered_at", "month_start", "value")
    ):
        totals.apply(year, batch)
    return totals.log.read().withColumnRenamed("batch_no", "batch_year")


def land_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Ingest yearly deliveries of text exports into one warehouse, assigning unique line IDs."""
    warehouse = scratch_folder(spark)
    with temporary_folder(spark) as deliveries_dir:

        def write_exports(layout: Layout) -> None:
            write_yearly_exports(
                read_line_table(spark, root, layout), deliveries_dir, layout
            )

        run_concurrently(spark, write_exports, LAYOUTS)
        for name in sorted(
            HadoopFileSystem(spark, deliveries_dir).names(deliveries_dir), key=int
        ):
            land_delivery(spark, join_path(deliveries_dir, name), warehouse)
    return landed_lines(spark, warehouse).selectExpr(
        "export_name",
        "delivery_no AS batch_year",
        "line_id AS landed_id",
        "line",
        "is_typed",
    )


def settled_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Confirm transactions in canonical blocks and mark those only on stale forks as orphaned."""
    settled = SettledLedger(spark, scratch_folder(spark))
    settled.refresh(open_ledger(spark, root))
    return settled.read()


def repair_rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Repair the recoverable quarantined lines and leave the rest in quarantine."""
    warehouse = scratch_folder(spark)
    load_table(Ledger.from_tables(spark, root), warehouse, "quarantine")
    return repair_quarantine(spark, warehouse, scratch_folder(spark)).drop(
        "reason", "line"
    )


def compact_stored_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Append quarterly deliveries to a table, compact small files and return monthly statistics."""
    table = open_table(spark, scratch_folder(spark), "transactions")
    backlog = Ledger.from_tables(spark, root).transactions().select(*table.columns)
    with cut_backlog(backlog, delivery_quarter()) as batches:
        for batch_group in (batches[:-1], batches[-1:]):
            for quarter, batch in batch_group:
                table.append(quarter, batch)
            table.compact(spread_by="line_id")
            table.free_replaced()
    metric_columns = {"file": F.input_file_name(), "chars": F.length("input")}
    compacted = table.read().withColumns(metric_columns)
    return compacted.groupBy("month_start").agg(
        F.count("*").alias("tx_count"),
        F.count_distinct("line_id").alias("line_count"),
        F.sum("value").alias("total_value"),
        F.sum("chars").alias("input_chars"),
        F.count_distinct("file").alias("file_count"),
    )
