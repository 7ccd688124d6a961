"""Tests common to all reports: edge cases, empty tables, reference SQL parity and query plans."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from tallyweir.llm import __main__ as command_line
from tallyweir.llm import queries
from tallyweir.llm.queries import REPORTS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMNS,
    make_text,
    write_tables,
)
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_same_table,
    executed_plan,
    new_session,
    run_sql,
    submit_concurrently,
)

JVM_ONLY_REPORTS = [
    queries.line_dedup,
    queries.personal_data_spans,
    queries.url_verdicts,
    queries.quality_ledger,
    queries.license_labels,
]

# The email address is synthetic test data.
TEXT_WITH_PII_AND_LICENSE = f"{make_text(60, 1)} kim@post.test MIT License"
EDGE_CASE_TABLES = {
    "documents": [*enumerate([*EDGE_CASE_TEXTS, make_text(30_000, 2)])]
    + [
        (-1, TEXT_WITH_PII_AND_LICENSE),
        (-1, TEXT_WITH_PII_AND_LICENSE),
        (-1, "other"),
        (None, TEXT_WITH_PII_AND_LICENSE),
        (None, None),
        (2**63 - 1, TEXT_WITH_PII_AND_LICENSE),
    ],
    "benchmark": [
        (1, make_text(12, 1)),
        (1, make_text(12, 1)),
        (None, "x"),
        (2, None),
        (3, ""),
    ],
    "labels": [(0, 0), (1, None), (None, 1), (-1, 1), (-1, 1), (3, 0), (3, 1), (99, 1)],
    "pages": [
        (1, "http://a.org/"),
        (1, "http://a.org/"),
        (None, "://"),
        (2, None),
        (3, ""),
    ],
}


def run_all_reports(spark, root):
    return submit_concurrently(
        lambda report: report(new_session(spark, LARGE_SCALE_SETTINGS), root).toArrow(),
        REPORTS,
    )


@pytest.fixture(scope="module")
def on_odd(spark, tmp_path_factory):
    return run_all_reports(
        spark,
        write_tables(
            tmp_path_factory.mktemp("odd"), CONFLICTING_COLUMNS, **EDGE_CASE_TABLES
        ),
    )


@pytest.fixture(scope="module")
def on_empty(spark, tmp_path_factory):
    return run_all_reports(spark, write_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="module")
def on_nulls(spark, tmp_path_factory):
    tables = dict.fromkeys(EDGE_CASE_TABLES, [(None, None)]) | {
        "benchmark": EDGE_CASE_TABLES["benchmark"]
    }
    return run_all_reports(
        spark, write_tables(tmp_path_factory.mktemp("nulls"), **tables)
    )


@pytest.mark.parametrize("report", REPORTS)
def test_handles_all_null_input(report, on_nulls):
    assert on_nulls[report].result().column(0).to_pylist() == [None]


@pytest.mark.parametrize("report", REPORTS)
def test_returns_one_result_per_edge_case_row(report, on_odd):
    rows = EDGE_CASE_TABLES["pages" if report is queries.url_verdicts else "documents"]
    result = on_odd[report].result()
    assert Counter(result.column(0).to_pylist()) == Counter(row[0] for row in rows)
    nullable_columns = {
        "doc_id",
        "page_id",
        "text",
        "component_id",
        "first_word",
        "last_word",
    }
    nullable_columns |= {"rule", "template", "purity"}
    assert {
        name for name in result.column_names if result[name].null_count
    } <= nullable_columns


@pytest.mark.parametrize("report", REPORTS)
def test_empty_input_returns_no_rows_with_same_column_types(report, on_odd, on_empty):
    result = on_empty[report].result()
    assert result.num_rows == 0
    assert result.schema.types == on_odd[report].result().schema.types


@pytest.mark.parametrize(
    "report", [report for report in REPORTS if queries.get_reference_sql(report)]
)
def test_report_matches_reference_sql(spark, sample_root, report):
    expected = run_sql(sample_root, queries.get_reference_sql(report))
    assert_same_table(report(spark, sample_root).toArrow(), expected)


@pytest.mark.parametrize("report", JVM_ONLY_REPORTS)
def test_plans_have_no_python_execution_or_cross_joins(
    spark, tmp_path, monkeypatch, report
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    plans.append(
        executed_plan(report(spark, write_tables(tmp_path, **EDGE_CASE_TABLES)))
    )
    for node in ("Python", "Pandas", "Arrow", "ExistingRDD", "Cartesian", "NestedLoop"):
        assert not any(node in plan for plan in plans)


def test_cli_writes_report(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    root = write_tables(tmp_path, documents=[(7, "two words")])
    output = str(tmp_path / "out")
    command_line.main(["quality_ledger", "--tables", root, "--output", output])
    assert spark.read.parquet(output).first()[:2] == (7, 2)
