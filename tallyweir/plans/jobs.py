"""The seven jobs that read text exports and publish results to a timestamped folder.

Each result is one file, ``<output root>/run-<UTC time>/<result>.json``.
"""

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.functions import AMOUNT
from tallyweir.plans import results
from tallyweir.session import run_concurrently
from tallyweir.sources.layouts import BLOCKS, CONTRACTS, SCAMS, TRANSACTIONS, Layout
from tallyweir.sources.ledger import Ledger
from tallyweir.storage.files import HadoopFileSystem, join_path
from tallyweir.storage.json_results import publish_json, read_json
from tallyweir.storage.scratch import materialize, scratch_scope


class RunInputs:
    """Input DataFrames for one run. Inputs shared by several results are computed once."""

    def __init__(self, ledger: Ledger, requested_results: Collection["Result"]):
        self.ledger = ledger
        tx_results = [
            result for result in requested_results if TRANSACTIONS in result.reads
        ]
        self._scam_results = [result for result in tx_results if SCAMS in result.reads]
        self._other_results = [
            result for result in tx_results if SCAMS not in result.reads
        ]
        self._block_results = [
            result for result in requested_results if BLOCKS in result.reads
        ]

    @cached_property
    def blocks(self) -> DataFrame:
        blocks = results.hex_field_lengths(self.ledger.blocks(), "miner", "size")
        return materialize(blocks) if len(self._block_results) > 1 else blocks

    @cached_property
    def transactions(self) -> DataFrame:
        transactions = self.ledger.transactions().withColumn(
            "has_gas", F.isnotnull("gas")
        )
        if len(self._other_results) + bool(self._scam_results) < 2:
            return transactions
        group_cols = ["has_gas"] if self._scam_results else []
        if self._scam_results or any(
            CONTRACTS in result.reads for result in self._other_results
        ):
            group_cols.append("to_address")
        return materialize(results.aggregate_by_month(transactions, *group_cols))

    @cached_property
    def takings(self) -> DataFrame:
        group_cols = {name for result in self._scam_results for name in result.split_by}
        tx_with_gas = self.transactions.filter("has_gas")
        scam_totals = results.sum_value_by_scam_report(
            tx_with_gas, self.ledger.reports(), *group_cols
        ).drop("address")
        return materialize(scam_totals) if len(self._scam_results) > 1 else scam_totals


@dataclass(frozen=True)
class Result:
    """Definition of a published result: its job, source exports, schema and query plan.

    ``split_by`` lists the transaction columns that this result needs scam totals grouped by.
    """

    job: str
    reads: tuple[Layout, ...]
    schema: str
    plan: Callable[[RunInputs], DataFrame]
    split_by: tuple[str, ...] = ()


def _define_category_result(category: str) -> Result:
    return Result(
        "scam_report",
        (TRANSACTIONS, SCAMS),
        "month string, total_value decimal(38,0)",
        lambda inputs: results.monthly_category_value(inputs.takings, category),
        split_by=("month_start",),
    )


# Published results, keyed by name. The three categories match the spelling in the scam reports.
RESULTS = {
    "monthly_tx_count": Result(
        "monthly_tx_count",
        (TRANSACTIONS,),
        "month string, tx_count bigint",
        lambda inputs: results.monthly_tx_count(inputs.transactions),
    ),
    "monthly_avg_value": Result(
        "monthly_avg_value",
        (TRANSACTIONS,),
        "month string, avg_value double",
        lambda inputs: results.monthly_avg_value(inputs.transactions),
    ),
    "top_contracts": Result(
        "top_contracts",
        (TRANSACTIONS, CONTRACTS),
        "address string, total_value decimal(38,0)",
        lambda inputs: results.top_contracts(
            inputs.transactions, inputs.ledger.contracts()
        ),
    ),
    "top_miners": Result(
        "top_miners",
        (BLOCKS,),
        "miner string, total_size bigint",
        lambda inputs: results.top_miners(inputs.blocks.filter("size IS NOT NULL")),
    ),
    "block_hex_overhead": Result(
        "block_hex_overhead",
        (BLOCKS,),
        "field string, hex_chars bigint, row_count bigint",
        lambda inputs: results.block_hex_overhead(inputs.blocks),
    ),
    "top_scams": Result(
        "scam_report",
        (TRANSACTIONS, SCAMS),
        "scam_id bigint, total_value decimal(38,0)",
        lambda inputs: results.top_scams(inputs.takings),
    ),
    "monthly_scamming_value": _define_category_result("Scamming"),
    "monthly_phishing_value": _define_category_result("Phishing"),
    "monthly_fake_ico_value": _define_category_result("Fake ICO"),
    "top_scam_categories": Result(
        "top_scam_categories",
        (TRANSACTIONS, SCAMS),
        "category string, total_value decimal(38,0)",
        lambda inputs: results.top_scam_categories(inputs.takings),
    ),
}

JOBS = tuple(dict.fromkeys(result.job for result in RESULTS.values()))


def get_results_for_jobs(jobs: Iterable[str]) -> dict[str, Result]:
    jobs = set(jobs)
    if unknown := jobs - set(JOBS):
        raise ValueError(f"Unknown jobs {sorted(unknown)}; choose from {list(JOBS)}")
    return {name: result for name, result in RESULTS.items() if result.job in jobs}


def format_path_timestamp(time: datetime) -> str:
    """Format a datetime as a UTC timestamp for use in paths. Naive datetimes are treated as UTC."""
    utc_time = time.astimezone(UTC) if time.tzinfo else time
    return f"{utc_time:%Y%m%dT%H%M%SZ}"


def run_folder_path(output_root: str, run_time: datetime) -> str:
    return join_path(output_root, f"run-{format_path_timestamp(run_time)}")


def publish_run(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    run_time: datetime | None = None,
    jobs: Iterable[str] = JOBS,
) -> str:
    """Run jobs on the exports under ``input_root`` and return the output folder.

    Existing results are skipped, so calling this again with the same ``run_time`` resumes an
    interrupted run.
    """
    folder = run_folder_path(output_root, run_time or datetime.now(UTC))
    publish_results(spark, Ledger.from_exports(spark, input_root), folder, jobs)
    return folder


def publish_results(
    spark: SparkSession, ledger: Ledger, folder: str, jobs: Iterable[str] = JOBS
) -> None:
    """Write the results of ``jobs`` to ``folder``, skipping any that already exist."""
    existing_files = HadoopFileSystem(spark, folder).names(folder)
    missing = {
        name: result
        for name, result in get_results_for_jobs(jobs).items()
        if f"{name}.json" not in existing_files
    }
    with scratch_scope():
        inputs = RunInputs(ledger, missing.values())
        plans = {name: result.plan(inputs) for name, result in missing.items()}
        run_concurrently(
            spark, lambda name: publish_json(plans[name], folder, f"{name}.json"), plans
        )


def read_result(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one published result using its declared schema."""
    return read_json(spark, join_path(folder, f"{name}.json"), RESULTS[name].schema)


def union_results(results_by_name: dict[str, DataFrame]) -> DataFrame:
    """Union results, tagging rows with ``result_name`` and filling missing columns with null."""
    tagged = [
        df.withColumn("result_name", F.lit(name))
        for name, df in results_by_name.items()
    ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)


def read_items(spark: SparkSession, folder: str) -> DataFrame:
    """Read a run's results into a common schema, with keys as ``item`` and totals as ``amount``."""

    def add_item_columns(df: DataFrame) -> DataFrame:
        key, measure = df.columns[:2]
        amount = F.lit(None) if measure == "avg_value" else F.col(measure)
        return df.withColumns(
            {"item": F.col(key).cast("string"), "amount": amount.cast(AMOUNT)}
        )

    combined = union_results(
        {name: add_item_columns(read_result(spark, folder, name)) for name in RESULTS}
    )
    return combined.select("result_name", "item", "amount", "avg_value", "row_count")
