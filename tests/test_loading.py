"""Test that loads produce the same tables regardless of batch boundaries, replays or crashes."""

import pytest

from tallyweir import Ledger, catalog
from tallyweir.forensics import queries as forensics
from tallyweir.forensics.scams import join_scams
from tallyweir.loading import queries
from tallyweir.loading.current_transactions import CurrentTransactions
from tallyweir.loading.deliveries import even_deliveries, yearly_deliveries
from tallyweir.loading.monthly_totals import MonthlyTotals
from tallyweir.loading.scam_history import ScamHistory
from tallyweir.loading.typed_tables import StoredLedger, load_table, open_table
from tallyweir.storage import tables
from tallyweir.streaming.queries import stream_monthly_totals
from tests.support import (
    assert_same_table,
    crash_at_commit,
    executed_plan,
    new_session,
    track_rows_read,
    run_sql,
    track_shuffled_rows,
    collect_tuples,
)


def assert_matches_specification(df, query, root):
    assert_same_table(df.toArrow(), run_sql(root, catalog.get_reference_sql(query)))


def test_load_table_is_idempotent(spark, odd_root, tmp_path):
    for _ in range(2):
        load_table(Ledger.from_tables(spark, odd_root), str(tmp_path), "transactions")
    table = open_table(spark, str(tmp_path), "transactions")
    assert_matches_specification(
        table.read().drop("delivered_at"), queries.clean_transactions, odd_root
    )
    assert list(tmp_path.glob("transactions/*/month_start=2018-01-01/*.parquet"))


def test_analyses_run_on_loaded_tables_with_pruning_and_pushdown(
    spark, odd_root, tmp_path
):
    for name in ("transactions", "scams"):
        load_table(Ledger.from_tables(spark, odd_root), str(tmp_path), name)
    session = new_session(spark, {"spark.sql.maxMetadataStringLength": "1000"})
    ledger = StoredLedger.from_warehouse(session, str(tmp_path))
    joined_df = join_scams(ledger.scam_transactions(), ledger.reports())
    assert_matches_specification(joined_df, forensics.join_scams, odd_root)

    plan = executed_plan(
        ledger.transfers().filter("month_start = '2018-01-01'").select("value")
    )
    assert "PartitionFilters: [isnotnull(month_start" in plan
    assert (
        "GreaterThan(value,0)" in plan
        and "input" not in plan.partition("ReadSchema")[2]
    )


def test_upsert_result_is_independent_of_batching(spark, odd_root, tmp_path):
    transactions_df = Ledger.from_tables(spark, odd_root).transactions()
    unordered_batches = [
        transactions_df.filter(f"line_id % 3 = {n}") for n in (0, 1, 2, 1)
    ]
    for batch_no, batch_df in enumerate(unordered_batches):
        with crash_at_commit(1, after=batch_no % 2):
            CurrentTransactions(spark, str(tmp_path)).apply(batch_no, batch_df)
        CurrentTransactions(spark, str(tmp_path)).apply(batch_no, batch_df)
    current_df = CurrentTransactions(spark, str(tmp_path)).read()
    assert_matches_specification(current_df, queries.upsert_transactions, odd_root)


def test_small_upsert_does_not_shuffle_large_table(spark_at_scale, tmp_path):
    def make_batch(start, end):
        return spark_at_scale.sql(f"""
            SELECT string(id) hash, timestamp_seconds({start}) delivered_at, id line_id,
                   'b' block_hash, 'x' from_address, 'y' to_address, id block_timestamp,
                   cast({start} AS decimal(38,0)) value
            FROM range({start}, {end})""")

    table = CurrentTransactions(spark_at_scale, str(tmp_path))
    table.apply(0, make_batch(0, 50_000))
    with track_shuffled_rows(spark_at_scale) as rows_shuffled:
        table.apply(1, make_batch(49_950, 50_050))
    assert 0 < sum(rows_shuffled) < 1000
    assert dict(table.read().groupBy("value").count().collect()) == {
        0: 49_950,
        49_950: 100,
    }


def delivery(spark, rows):
    """Build a transactions DataFrame from (hash, delivery epoch second, line ID, value) tuples."""
    schema = "hash string, second bigint, line_id bigint, value bigint"
    return spark.createDataFrame(rows, schema).selectExpr(
        "hash",
        "timestamp_seconds(second) AS delivered_at",
        "line_id",
        "'b' AS block_hash",
        "'x' AS from_address",
        "string(null) AS to_address",
        "cast(value AS decimal(38,0)) AS value",
        "0L AS block_timestamp",
    )


def test_upsert_reads_parsed_batch_twice_and_shuffles_it_once(spark_at_scale, tmp_path):
    table = CurrentTransactions(spark_at_scale, str(tmp_path))
    table.apply(0, delivery(spark_at_scale, [(str(n), 0, n, 1) for n in range(10)]))
    batch_df = delivery(spark_at_scale, [(str(n), 1, 10 + n, 2) for n in range(1000)])
    with track_rows_read(spark_at_scale) as rows_read, track_shuffled_rows(
        spark_at_scale
    ) as rows_shuffled:
        table.apply(1, batch_df)
    assert sum(rows_read) == 2 * 1000 + 10
    # Each key shuffles its own row plus at most one Bloom filter word.
    assert sum(rows_shuffled) <= 2 * 1000 + 10
    assert collect_tuples(table.read().groupBy("value").count()) == [(2, 1000)]


@pytest.mark.parametrize("sieve_is_full", [False, True])
def test_upsert_handles_nulls_duplicates_late_rows_and_empty_batches(
    spark_at_scale, tmp_path, monkeypatch, sieve_is_full
):
    if sieve_is_full:
        monkeypatch.setattr(tables, "sift", lambda df, keys_df, on: df)
    first = [
        ("a", 5, 1, 1),
        ("a", 5, 1, 1),
        ("b", 5, 2, None),
        ("c", None, 3, 3),
        ("d", 5, 4, 4),
    ]
    last = [("a", 2, 5, 5), ("b", 5, 2, 6), ("c", 7, 7, 7), ("A", None, None, None)]
    missing_key_rows = [(None, 9, 8, 8), ("", 9, 9, 9)]
    table = CurrentTransactions(spark_at_scale, str(tmp_path))
    for batch_no, rows in enumerate(
        [[], first + missing_key_rows, missing_key_rows, last + last]
    ):
        table.apply(batch_no, delivery(spark_at_scale, rows))

    result_df = table.read().selectExpr(
        "hash", "value", "unix_seconds(first_delivered_at)"
    )
    expected = [("A", None, None), ("a", 1, 2), ("b", 6, 5), ("c", 7, 7), ("d", 4, 5)]
    assert sorted(collect_tuples(result_df)) == expected
    (batch_dir,) = tmp_path.glob("batch_00000003_*")
    changes = sorted(
        collect_tuples(
            spark_at_scale.read.parquet(str(batch_dir)).select("hash", "change")
        )
    )
    assert changes == [
        ("A", "insert"),
        ("a", "update"),
        ("b", "update"),
        ("c", "update"),
    ]


def test_monthly_totals_recover_from_crash_between_totals_and_log(
    spark, odd_root, tmp_path
):
    totals = MonthlyTotals(spark, str(tmp_path))
    for year, batch_df in yearly_deliveries(
        Ledger.from_tables(spark, odd_root).transactions()
    ):
        with crash_at_commit(1 + year % 2):
            totals.apply(year, batch_df)
        for _ in range(2):
            totals.apply(year, batch_df)
    log_df = totals.log.read().withColumnRenamed("batch_no", "batch_year")
    assert_matches_specification(log_df, queries.refresh_monthly_totals, odd_root)
    assert_matches_specification(totals.read(), stream_monthly_totals, odd_root)


@pytest.mark.parametrize("periods", [1, 6])
def test_scam_history_is_independent_of_batching(spark, odd_root, tmp_path, periods):
    history = ScamHistory(spark, str(tmp_path))
    for batch_no, batch_df in even_deliveries(
        Ledger.from_tables(spark, odd_root).reports(), periods
    ):
        for _ in range(2):
            history.apply(batch_no, batch_df)
    assert_matches_specification(history.read(), queries.scam_status_history, odd_root)
