"""Check the physical plan properties that queries need to scale on a large cluster."""

import re

import pytest

from tallyweir import Ledger, catalog
from tallyweir.plans import jobs, results
from tests.support import executed_plan

QUERIES = catalog.queries()
QUERIES_STORING_RAW_TEXT = ("clean_transactions", "quarantine_rejected_lines")
# For each multi-step job, the number of steps that shuffle full rows to lay out output files.
LAYOUT_STEPS = {
    "compare_published_runs": 1,
    "compact_stored_transactions": 2,
    "repair_rejected_lines": 2,
}


def plan_of(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(frame):
    """Return the names of all columns that enter a shuffle."""
    execution = frame._jdf.queryExecution()
    formatted_plan = frame.sparkSession._jvm.PythonSQLUtils.explainString(
        execution, "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", formatted_plan)
    return set(re.findall(r"(\w+)#\d+", " ".join(exchange_inputs)))


@pytest.fixture
def frames(odd_runs, name):
    """Return a query's materialized intermediate DataFrames and its final DataFrame."""
    return odd_runs[name].result()[0]


@pytest.mark.parametrize("name", QUERIES)
def test_plans_avoid_cross_joins_and_unexpected_python_udfs(frames, name):
    plans = "".join(map(plan_of, frames))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plans
    )
    assert ("ArrowEvalPython" in plans) == (name == "approx_similar_bytecode")


@pytest.mark.parametrize("name", QUERIES_STORING_RAW_TEXT)
def test_partitioned_load_shuffles_only_to_rebalance(frames, name):
    (exchange,) = re.findall("Exchange.*", "".join(map(plan_of, frames)))
    assert "REBALANCE" in exchange


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_STORING_RAW_TEXT]
)
def test_wide_columns_are_shuffled_only_for_file_layout(frames, name):
    wide_columns = {"line", "_fields", "input", "logs_bloom"}
    steps = [frame for frame in frames if shuffled_columns(frame) & wide_columns]
    assert len(steps) == LAYOUT_STEPS.get(name, 0)
    assert all(plan_of(step).count("Exchange") == 1 for step in steps)


@pytest.mark.parametrize("name", QUERIES)
def test_transactions_are_parsed_at_most_once(frames, name):
    scan_count = "".join(map(plan_of, frames)).count("transaction_lines.parquet")
    assert scan_count <= 1


@pytest.mark.parametrize("name", ["approx_similar_bytecode"])
def test_bytecode_is_hashed_once_and_excluded_from_pair_join(frames):
    sketches_df, pairs_df = frames
    assert plan_of(sketches_df).count("ArrowEvalPython") == 1
    assert not re.search("Python|bytecode#", plan_of(pairs_df))


def test_monthly_only_run_does_not_shuffle_addresses(spark, odd_root):
    monthly_results = [
        jobs.RESULTS[name] for name in ("monthly_tx_count", "monthly_avg_value")
    ]
    shared_df = jobs.RunInputs(
        Ledger.from_tables(spark, odd_root), monthly_results
    ).transactions
    assert shared_df.columns == ["month_start", "tx_count", "value"]


def test_result_reads_one_column_and_parses_only_required_fields(spark, odd_root):
    plan = plan_of(
        results.monthly_avg_value(Ledger.from_tables(spark, odd_root).transactions())
    )
    assert plan.count("split(") == plan.count("ReadSchema: struct<line:string>") == 1
    assert set(re.findall(r"_fields#\d+\[(\d+)\]", plan)) == {"7", "11"}


def test_block_hex_overhead_uses_one_scan_and_one_shuffle(spark, odd_root):
    blocks_df = Ledger.from_tables(spark, odd_root).blocks()
    plan = plan_of(results.block_hex_overhead(results.hex_field_lengths(blocks_df)))
    assert plan.count("FileScan") == plan.count("Exchange") == 1


def test_top_contracts_shuffles_each_input_once_and_avoids_global_sort(
    spark_at_scale, odd_root
):
    ledger = Ledger.from_tables(spark_at_scale, odd_root)
    plan = executed_plan(
        results.top_contracts(ledger.transactions(), ledger.contracts())
    )
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert plan.count("FileScan") == plan.count("- Exchange") == 2


def test_semi_join_on_small_table_filters_transactions_before_shuffle(spark, odd_root):
    ledger = Ledger.from_tables(spark, odd_root)
    for frame in (
        results.contract_totals(ledger.transactions(), ledger.contracts()),
        results.sum_value_by_scam_report(ledger.scam_transactions(), ledger.reports()),
    ):
        assert "LeftSemi" in plan_of(frame).partition("partial_sum")[2]
