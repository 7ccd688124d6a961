"""Command-line interface for publishing reports, loading tables and running queries or streams."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tallyweir import catalog
from tallyweir.loading import typed_tables
from tallyweir.loading.current_transactions import CurrentTransactions
from tallyweir.loading.landing import land_delivery
from tallyweir.loading.monthly_totals import MonthlyTotals
from tallyweir.loading.repairs import repair_quarantine
from tallyweir.loading.scam_history import ScamHistory
from tallyweir.loading.settlement import SettledLedger
from tallyweir.plans import jobs
from tallyweir.plans.comparison import publish_comparison
from tallyweir.session import build_session
from tallyweir.sources.ledger import Ledger
from tallyweir.sources.lines import ingest_exports
from tallyweir.storage.files import join_path
from tallyweir.storage.json_results import write_json
from tallyweir.storage.object_store import configure_object_store
from tallyweir.streaming.alerts import ScamAlertsStream
from tallyweir.streaming.feeds import (
    DistinctTransactionsStream,
    TransactionBlocksStream,
)
from tallyweir.streaming.notices import VictimNoticesStream
from tallyweir.streaming.sessions import SenderSessionsStream
from tallyweir.streaming.totals import (
    DailyCloseStream,
    MonthlyTotalsStream,
    TopContractsStream,
)

# Table name -> (table class, Ledger method that reads its input from a delivery).
_INCREMENTAL_TABLES = {
    "current_transactions": (CurrentTransactions, Ledger.transactions),
    "monthly_totals": (MonthlyTotals, Ledger.transactions),
    "scam_history": (ScamHistory, Ledger.reports),
}
# Stream name -> (job class, Ledger method that reads the static data needed at startup, if any).
_STREAMS = {
    "monthly_totals": (MonthlyTotalsStream, None),
    "top_contracts": (TopContractsStream, Ledger.contracts),
    "daily_close": (DailyCloseStream, None),
    "scam_alerts": (ScamAlertsStream, Ledger.reports),
    "distinct_transactions": (DistinctTransactionsStream, None),
    "transaction_blocks": (TransactionBlocksStream, None),
    "sender_sessions": (SenderSessionsStream, None),
    "victim_notices": (VictimNoticesStream, None),
}
_PATH_HELP = {
    "input_root": "folder or URI that holds the text exports",
    "output_root": "where the folder of the run is made",
    "tables": "folder or URI of the line tables",
    "warehouse": "folder or URI of the stored tables",
    "inbox": "where files of the line tables arrive",
    "output": "new folder for the result",
}


def _session(args: argparse.Namespace) -> SparkSession:
    return build_session(f"tallyweir {args.command}")


def _publish(args: argparse.Namespace) -> None:
    """Publish the reports as JSON to a timestamped run directory."""
    run_time = args.run_time or datetime.now(UTC)
    # Print the path first: its timestamp is needed to resume an interrupted run.
    print(jobs.run_folder_path(args.output_root, run_time), flush=True)
    job_names = args.job or jobs.JOBS
    jobs.publish_run(
        _session(args), args.input_root, args.output_root, run_time, job_names
    )


def _land(args: argparse.Namespace) -> None:
    """Ingest text exports into the line tables that the other commands read."""
    ingest_exports(_session(args), args.input_root, args.tables, args.delivery_no)


def _load(args: argparse.Namespace) -> None:
    """Run a full load of the typed tables and the quarantine."""
    ledger = Ledger.from_tables(_session(args), args.tables)
    for name in args.table or typed_tables.TABLES:
        typed_tables.load_table(ledger, args.warehouse, name)


def _apply(args: argparse.Namespace) -> None:
    """Apply one delivery to the incremental tables. Idempotent per batch number."""
    spark = _session(args)
    delivery = Ledger.from_tables(spark, args.tables)
    for name in args.table or _INCREMENTAL_TABLES:
        table_cls, reader = _INCREMENTAL_TABLES[name]
        table_cls(spark, join_path(args.warehouse, name)).apply(
            args.batch_no, reader(delivery)
        )


def _receive(args: argparse.Namespace) -> None:
    """Ingest one delivery of text exports into a warehouse. Idempotent per delivery."""
    land_delivery(_session(args), args.input_root, args.warehouse, args.delivery_no)


def _compact(args: argparse.Namespace) -> None:
    """Compact the typed transactions table and print the directories that can be deleted."""
    table = typed_tables.open_loaded(_session(args), args.warehouse, "transactions")
    table.compact(spread_by="line_id")
    for folder in table.unused_folders():
        print(folder)


def _repair(args: argparse.Namespace) -> None:
    """Move repairable lines from the quarantine into new text exports."""
    repair_quarantine(_session(args), args.warehouse, args.output)


def _settle(args: argparse.Namespace) -> None:
    """Reconcile the typed transactions with the chain, separating out orphaned transactions."""
    spark = _session(args)
    ledger = typed_tables.StoredLedger.from_warehouse(spark, args.warehouse)
    SettledLedger(spark, join_path(args.warehouse, "settled")).refresh(ledger)


def _compare(args: argparse.Namespace) -> None:
    """Publish point-in-time and current reports, along with their differences."""
    run_time = args.run_time or datetime.now(UTC)
    print(jobs.run_folder_path(args.output_root, run_time), flush=True)
    publish_comparison(
        _session(args), args.warehouse, args.output_root, args.as_of, run_time
    )


def _run_query(args: argparse.Namespace) -> None:
    """Run one query and write its result."""
    result = catalog.queries()[args.name](_session(args), args.tables or args.warehouse)
    if args.format == "json":
        write_json(result, args.output)
    else:
        configure_object_store(result.sparkSession, args.output)
        result.write.parquet(args.output)


def _run_stream(args: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    job_cls, static_reader = _STREAMS[args.name]
    if static_reader and not args.tables:
        raise SystemExit(f"The stream {args.name} needs --tables")
    spark = _session(args)
    static_dfs = (
        [static_reader(Ledger.from_tables(spark, args.tables))] if static_reader else []
    )
    job = job_cls(spark, join_path(args.warehouse, f"stream_{args.name}"), *static_dfs)
    if args.every:
        job.start(args.inbox, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(args.inbox)


def _list_queries(args: argparse.Namespace) -> None:
    """List the available queries."""
    for name, query in catalog.queries().items():
        print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyweir", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for path_arg in path_args:
            option = f"--{path_arg.replace('_', '-')}"
            command.add_argument(option, required=True, help=_PATH_HELP[path_arg])
        return command

    repeatable_opts = {
        "action": "append",
        "help": "may be repeated; the default is all",
    }
    publish = add_command("publish", _publish, "input_root", "output_root")
    publish.add_argument("--job", choices=jobs.JOBS, **repeatable_opts)
    compare = add_command("compare", _compare, "warehouse", "output_root")
    compare.add_argument(
        "--as-of", type=datetime.fromisoformat, required=True, help="ISO time"
    )
    run_opts = {
        "type": datetime.fromisoformat,
        "help": "ISO time, or the stamp of a run to finish",
    }
    for command in (publish, compare):
        command.add_argument("--run-time", **run_opts)

    land = add_command("land", _land, "input_root", "tables")
    land.add_argument(
        "--delivery-no", type=int, required=True, help="new for every delivery"
    )

    load = add_command("load", _load, "tables", "warehouse")
    load.add_argument("--table", choices=typed_tables.TABLES, **repeatable_opts)

    apply = add_command("apply", _apply, "tables", "warehouse")
    apply.add_argument(
        "--batch-no", type=int, required=True, help="rises with every delivery"
    )
    apply.add_argument("--table", choices=_INCREMENTAL_TABLES, **repeatable_opts)

    receive = add_command("receive", _receive, "input_root", "warehouse")
    receive.add_argument(
        "--delivery-no", type=int, help="default: the end of the folder's name"
    )
    add_command("compact", _compact, "warehouse")
    add_command("repair", _repair, "warehouse", "output")
    add_command("settle", _settle, "warehouse")

    query = add_command("query", _run_query, "output")
    source = query.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help=_PATH_HELP["tables"])
    source.add_argument(
        "--warehouse", help="loaded tables, for analyses that need no raw lines"
    )
    query.add_argument(
        "name", choices=catalog.queries(), metavar="NAME", help="see: list"
    )
    query.add_argument("--format", choices=("parquet", "json"), default="parquet")

    stream = add_command("stream", _run_stream, "inbox", "warehouse")
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--tables", help="line tables with the contracts or reports to know"
    )
    stream.add_argument(
        "--every", help='keep running with batches this far apart, like "1 minute"'
    )

    add_command("list", _list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.run(args)
