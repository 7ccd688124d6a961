"""Check every exact query against its reference SQL, run on an independent engine."""

import pytest

from tallyweir import Ledger, catalog
from tallyweir.loading.typed_tables import load_table
from tallyweir.sources.layouts import LAYOUTS
from tests.support import assert_same_table, new_session, run_sql, submit_concurrently

QUERIES = catalog.queries()
QUERIES_WITH_SPECS = [
    name for name, query in QUERIES.items() if catalog.get_reference_sql(query)
]
RAW_LINE_QUERIES = {
    "validation_summary",
    "field_profile",
    "sender_nonce_gaps",
    "double_counting_audit",
}
ANALYSES = catalog.queries("analytics", "forensics", "graph", "quality", "operators")
TYPED_TABLE_QUERIES = [
    name
    for name in ANALYSES
    if name in QUERIES_WITH_SPECS and name not in RAW_LINE_QUERIES
]


def run_selected_queries(request, spark, root, test_name):
    """Run the queries for which the named test is selected."""
    selected_items = [
        item for item in request.session.items if item.originalname == test_name
    ]

    def run_query(name):
        return QUERIES[name](new_session(spark), root).toArrow()

    return submit_concurrently(
        run_query, [item.callspec.params["name"] for item in selected_items]
    )


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_root):
    return run_selected_queries(request, spark, sample_root, "test_sample_ledger")


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_root):
    return run_selected_queries(request, spark, empty_root, "test_empty_ledger")


@pytest.fixture(scope="module")
def on_warehouse(request, spark, odd_root, tmp_path_factory):
    warehouse = str(tmp_path_factory.mktemp("warehouse"))
    for layout in LAYOUTS:
        load_table(Ledger.from_tables(spark, odd_root), warehouse, layout.name)
    return run_selected_queries(
        request, spark, warehouse, "test_odd_ledger_from_a_warehouse"
    )


@pytest.mark.parametrize("name", TYPED_TABLE_QUERIES)
def test_odd_ledger_from_a_warehouse(name, on_warehouse, odd_root):
    expected = run_sql(odd_root, catalog.get_reference_sql(QUERIES[name]))
    assert_same_table(on_warehouse[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_sample_ledger(name, on_sample, sample_root):
    expected = run_sql(sample_root, catalog.get_reference_sql(QUERIES[name]))
    assert expected.num_rows
    assert_same_table(on_sample[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_odd_ledger_with_large_scale_settings(name, odd_runs, odd_root):
    expected = run_sql(odd_root, catalog.get_reference_sql(QUERIES[name]))
    assert expected.num_rows
    assert_same_table(odd_runs[name].result()[1], expected)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_ledger(name, on_empty, empty_root):
    result = on_empty[name].result()
    if name in QUERIES_WITH_SPECS:
        assert_same_table(
            result, run_sql(empty_root, catalog.get_reference_sql(QUERIES[name]))
        )
    else:
        assert result.num_rows == 0
