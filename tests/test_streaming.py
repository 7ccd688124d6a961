import pytest
from pyspark.sql import functions as F

from tallyweir import Ledger, catalog
from tallyweir.streaming import queries
from tallyweir.streaming.alerts import ScamAlertsStream
from tallyweir.streaming.feeds import (
    DistinctTransactionsStream,
    TransactionBlocksStream,
)
from tallyweir.streaming.notices import VictimNoticesStream
from tallyweir.streaming.periods import overlaps_days
from tallyweir.streaming.replay import replay
from tallyweir.streaming.sessions import SenderSessionsStream
from tallyweir.streaming.totals import (
    DailyCloseStream,
    MonthlyTotalsStream,
    TopContractsStream,
)
from tests.ledgers import (
    COIN,
    SECONDS_PER_DAY,
    NEW_YEAR_2018,
    SECONDS_PER_YEAR,
    block,
    report,
    transaction,
    write_line_file,
)
from tests.support import (
    assert_same_table,
    crash_at_commit,
    new_session,
    run_sql,
    track_shuffled_rows,
    collect_tuples,
)

T = NEW_YEAR_2018


@pytest.fixture
def session(spark):
    return new_session(spark, {"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes lines to the inbox, runs a job and returns its sorted output."""
    inbox, next_id = tmp_path / "inbox", [1]

    def deliver(job, **lines_by_feed):
        for layout in job.feeds:
            new_lines = lines_by_feed.get(layout.name, [])
            write_line_file(
                inbox / layout.line_table / f"{next_id[0]}.parquet",
                new_lines,
                next_id[0],
            )
        next_id[0] += 10
        job.catch_up(str(inbox))
        return sorted(collect_tuples(job.read()))

    return deliver


@pytest.mark.parametrize(
    ("query", "job_type", "known"),
    [
        (queries.stream_monthly_totals, MonthlyTotalsStream, []),
        (queries.stream_top_contracts, TopContractsStream, [Ledger.contracts]),
        (queries.stream_daily_close, DailyCloseStream, []),
        (queries.stream_scam_alerts, ScamAlertsStream, [Ledger.reports]),
        (queries.stream_distinct_transactions, DistinctTransactionsStream, []),
        (queries.stream_transaction_blocks, TransactionBlocksStream, []),
        (queries.stream_sender_sessions, SenderSessionsStream, []),
        (queries.stream_victim_notices, VictimNoticesStream, []),
    ],
)
def test_stream_recovers_from_crash_in_every_batch(
    session, odd_root, tmp_path, query, job_type, known
):
    crashes = []

    class CrashingStream(job_type):
        def catch_up(self, inbox):
            crashes.append(inbox)
            with crash_at_commit(1, after=len(crashes) > 1):
                super().catch_up(inbox)
            super().catch_up(inbox)

    ledger = Ledger.from_tables(session, odd_root)
    job = CrashingStream(
        session, str(tmp_path), *(load_static_df(ledger) for load_static_df in known)
    )
    result_df = replay(job, ledger, deliveries=4)
    assert len(crashes) > 1
    assert_same_table(
        result_df.toArrow(), run_sql(odd_root, catalog.get_reference_sql(query))
    )


def test_top_contract_can_drop_out_of_ranking(session, tmp_path, deliver):
    contracts_df = session.createDataFrame([("a",), ("b",), ("b",)], "address string")
    job = TopContractsStream(session, str(tmp_path / "job"), contracts_df, k=1)
    first_batch = [
        transaction("x", "a", 9),
        transaction("x", "b", 4),
        transaction("x", "c", 99),
    ]
    assert deliver(job, transactions=first_batch) == [(1, "a", 9)]
    assert deliver(job, transactions=[None, "damaged"]) == [(1, "a", 9)]
    assert deliver(job, transactions=[transaction("x", "a", -2)]) == [(1, "b", 8)]


def test_daily_close_cuts_off_at_1am_and_stores_late_records_separately(
    session, tmp_path, deliver
):
    job = DailyCloseStream(session, str(tmp_path / "job"))
    cutoff = T + SECONDS_PER_DAY + 3600
    deliver(job, transactions=[(cutoff - 0.001, transaction(value=5))])
    (daily_totals,) = deliver(
        job, transactions=[(cutoff, transaction(value=7, hash="late"))]
    )
    assert daily_totals[1:] == (1, 5, 1, 7)
    assert collect_tuples(job.late.read().select("hash", "value")) == [("late", 7)]


def test_scam_alert_fires_once_in_batch_that_reaches_threshold(
    session, tmp_path, deliver
):
    reports_df = session.createDataFrame(
        [("s", 8), ("s", 3)], "address string, scam_id bigint"
    )
    job = ScamAlertsStream(session, str(tmp_path / "job"), reports_df)
    assert deliver(job, transactions=[transaction("x", "s", 10 * COIN - 1)]) == []
    second_batch = [
        (T + 2, transaction("x", "s", 50 * COIN)),
        (T + 1, transaction("x", "s", 1)),
    ]
    expected_alerts = [("s", 3, 12, 2, 10 * COIN)]
    assert deliver(job, transactions=second_batch) == expected_alerts
    assert (
        deliver(job, transactions=[(T + 3, transaction("x", "s", 50 * COIN))])
        == expected_alerts
    )


def test_deduplication_keeps_first_valid_record_per_hash_without_expiry(
    session, tmp_path, deliver
):
    job = DistinctTransactionsStream(session, str(tmp_path / "job"))
    first_batch = [
        (T + 2, transaction(value=3, hash="h")),
        (T + 1, transaction(value=2, hash="h")),
        (T, transaction(value="invalid", hash="h")),
    ]
    expected = [("h", 2, "a", "b", 2, T)]
    assert deliver(job, transactions=first_batch) == expected
    assert (
        deliver(
            job,
            transactions=[(T + 9 * SECONDS_PER_YEAR, transaction(value=4, hash="h"))],
        )
        == expected
    )


def test_join_window_is_24_hours_all_year(session, tmp_path, deliver):
    timestamps = [T + day * SECONDS_PER_DAY for day in range(366)]
    blocks = [(ts, block(hash=ts, size=1)) for ts in timestamps]
    transactions = [
        (ts + SECONDS_PER_DAY + n, transaction(value=n, block_hash=ts))
        for ts in timestamps
        for n in (0, 1)
    ]
    job = TransactionBlocksStream(session, str(tmp_path / "job"))
    assert [
        row[-1] for row in deliver(job, transactions=transactions, blocks=blocks)
    ] == [0] * 366


@pytest.mark.parametrize("t", [T, 0])
def test_join_matches_either_arrival_order_within_one_day(
    session, tmp_path, deliver, t
):
    job = TransactionBlocksStream(session, str(tmp_path / "job"))
    tx_line = transaction(block_hash="b")
    assert (
        deliver(
            job,
            transactions=[
                (t - SECONDS_PER_DAY - 1, tx_line),
                (t - SECONDS_PER_DAY, tx_line),
            ],
        )
        == []
    )
    assert deliver(job, blocks=[(t, block(hash="b", miner="m", size=1))]) == [
        (2, 11, "b", "m", 1)
    ]
    joined_rows = deliver(
        job,
        transactions=[
            (t + SECONDS_PER_DAY, tx_line),
            (t + SECONDS_PER_DAY + 1, tx_line),
        ],
    )
    assert [row[0] for row in joined_rows] == [2, 21]


@pytest.mark.parametrize("delay", [2 * 3600, SECONDS_PER_YEAR])
def test_late_arriving_file_is_still_joined(session, tmp_path, deliver, delay):
    job = TransactionBlocksStream(session, str(tmp_path / "job"))
    deliver(
        job,
        transactions=[
            (T, transaction(block_hash="x")),
            (T + delay, transaction(block_hash="y")),
        ],
        blocks=[
            (T, block(hash="b", miner="m", size=1)),
            (T + delay, block(hash="z", size=1)),
        ],
    )
    joined_rows = deliver(
        job,
        transactions=[(T, transaction(block_hash="b"))],
        blocks=[(T, block(hash="x", miner="n", size=1))],
    )
    assert joined_rows == [(1, 11, "x", "n", 1), (11, 1, "b", "m", 1)]


@pytest.mark.parametrize(
    ("job_type", "columns"),
    [
        (
            DistinctTransactionsStream,
            """string(id) hash, id line_id, 'a' from_address, 'b' to_address, id block_timestamp,
            cast(1 AS decimal(38,0)) value, timestamp_seconds(id) delivered_at""",
        ),
        (
            TransactionBlocksStream,
            """id % 2 = 0 is_block, id line_id, id delivered_micros, string(id DIV 2) block_hash,
            'm' miner, cast(1 AS decimal(38,0)) value""",
        ),
        (
            SenderSessionsStream,
            """string(id) from_address, 0L session_start, 0L session_end, 1L tx_count,
            cast(1 AS decimal(38,0)) total_value""",
        ),
    ],
    ids=["distinct", "blocks", "sessions"],
)
def test_small_batch_does_not_shuffle_full_history(
    spark_at_scale, tmp_path, job_type, columns
):
    job = job_type(spark_at_scale, str(tmp_path))
    job.store(spark_at_scale.sql(f"SELECT {columns} FROM range(50000)"), 0)
    with track_shuffled_rows(spark_at_scale) as shuffled_row_counts:
        job.store(spark_at_scale.sql(f"SELECT {columns} FROM range(49950, 50050)"), 1)
    assert 0 < sum(shuffled_row_counts) < 1500


def test_late_transactions_merge_and_extend_sessions(session, tmp_path, deliver):
    job = SenderSessionsStream(session, str(tmp_path / "job"))

    def deliver_and_get_sessions(*timestamps):
        rows = deliver(job, transactions=[transaction(time=ts) for ts in timestamps])
        return [(start, end, count) for _, start, end, count, _ in rows]

    assert deliver_and_get_sessions(0, 3600, 5401) == [
        (0, 0, 1),
        (3600, 3600, 1),
        (5401, 5401, 1),
    ]
    assert deliver_and_get_sessions(1800) == [(0, 3600, 3), (5401, 5401, 1)]
    assert deliver_and_get_sessions(-1800, 5401) == [(-1800, 3600, 4), (5401, 5401, 2)]
    assert deliver_and_get_sessions(3601) == [(-1800, 5401, 7)]


def test_overlaps_days_keeps_affected_days_and_skips_large_gaps(spark):
    days = [-400, *range(0, 200, 2), 900]
    noon = F.col("id") * SECONDS_PER_DAY + SECONDS_PER_DAY // 2
    matched_days = collect_tuples(
        spark.range(-999, 999).filter(overlaps_days(noon, noon, days, SECONDS_PER_DAY))
    )
    assert set(matched_days) == {
        (day + offset,) for day in days for offset in (-1, 0, 1)
    }


def test_victim_is_notified_once_even_if_report_arrives_a_year_later(
    session, tmp_path, deliver
):
    def deliver_and_get_notices(**lines_by_feed):
        return [(row[0], *row[3:6], row[7]) for row in deliver(job, **lines_by_feed)]

    job = VictimNoticesStream(session, str(tmp_path / "job"))
    assert (
        deliver_and_get_notices(
            transactions=[transaction("a", "s", 5), transaction("a", "s", 6)]
        )
        == []
    )
    initial_notices = [("a", 5, 1, "Phishing", True)]
    assert (
        deliver_and_get_notices(scams=[(T + SECONDS_PER_YEAR, report(1, "s"))])
        == initial_notices
    )
    later_payments = [
        (T + 2 * SECONDS_PER_YEAR, transaction(payer, "s", 7)) for payer in "ab"
    ]
    revised_reports = [(T + 2 * SECONDS_PER_YEAR, report(2, "s", "Scamming"))]
    assert deliver_and_get_notices(
        transactions=later_payments, scams=revised_reports
    ) == [*initial_notices, ("b", 7, 1, "Phishing", False)]
