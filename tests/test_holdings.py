"""Test holding times against a FIFO queue and wealth concentration against a pairwise reference."""

import math
from collections import Counter, defaultdict, deque
from datetime import date

import pytest

from tallyweir.analytics import queries
from tests.ledgers import (
    SECONDS_PER_DAY,
    NEW_YEAR_2018,
    make_long_hashes,
    transaction,
    write_tables,
)
from tests.support import (
    arrow_to_tuples,
    track_shuffle_and_output_bytes,
    records,
    track_rows_read,
    collect_tuples,
)


def read_ordered_transfers(root):
    rows = records(
        root,
        """SELECT from_address, to_address, block_timestamp, month_start, value
        FROM distinct_transfers ORDER BY block_timestamp, transaction_index NULLS LAST, hash""",
    )
    return [(*row[:-1], int(row[-1])) for row in rows]


@pytest.mark.parametrize("name", ["monthly_holding_time"])
def test_holding_times_match_per_address_fifo_reference(name, odd_runs, odd_root):
    queues = defaultdict(deque)
    funded = Counter()
    unfunded = Counter()
    value_seconds = Counter()
    for sender, recipient, time, month, value in read_ordered_transfers(odd_root):
        remaining, queue = value, queues[sender]
        while remaining and queue:
            received_at, amount = queue.popleft()
            matched = min(amount, remaining)
            if matched < amount:
                queue.appendleft((received_at, amount - matched))
            remaining -= matched
            funded[month] += matched
            value_seconds[month] += matched * (time - received_at)
        unfunded[month] += remaining
        queues[recipient].append((time, value))

    def get_mean_days(month):
        return (
            pytest.approx(value_seconds[month] / funded[month] / SECONDS_PER_DAY)
            if funded[month]
            else None
        )

    expected = [(m, funded[m], unfunded[m], get_mean_days(m)) for m in sorted(unfunded)]
    assert sorted(arrow_to_tuples(odd_runs[name].result()[1])) == expected


def test_hashes_order_transfers_but_are_dropped_before_fifo_matching(
    spark_at_scale, tmp_path
):
    hashes = sorted(make_long_hashes(500))
    lines = [
        transaction(f"a{n}", f"a{n + 1}", 5, hash=tx_hash)
        for n, tx_hash in enumerate(hashes)
    ]
    root = write_tables(tmp_path, transactions=lines[::-1])
    with track_shuffle_and_output_bytes(spark_at_scale) as byte_counts:
        result = collect_tuples(queries.monthly_holding_time(spark_at_scale, root))
    assert result == [(date(2018, 1, 1), 499 * 5, 5, 0)]
    assert sum(byte_counts) < 4 * sum(map(len, hashes))


def test_fifo_matching_needs_few_scans_for_skewed_address(spark_at_scale, tmp_path):
    lines = [transaction(f"a{n}", "hub", 5, NEW_YEAR_2018 + n) for n in range(200)]
    lines += [
        transaction("hub", f"b{n}", 5, NEW_YEAR_2018 + SECONDS_PER_DAY + n)
        for n in range(300)
    ]
    # Add synthetic duplicate, null, empty and malformed lines.
    root = write_tables(tmp_path, transactions=[*lines, lines[0], None, "", "0x1,,"])
    with track_rows_read(spark_at_scale) as rows_read:
        result = collect_tuples(queries.monthly_holding_time(spark_at_scale, root))
    assert result == [(date(2018, 1, 1), 200 * 5, (200 + 100) * 5, 1)]
    assert sum(rows_read) < 16 * len(lines)


@pytest.mark.parametrize("name", ["monthly_wealth_concentration"])
def test_concentration_matches_pairwise_reference(name, odd_runs, odd_root):
    monthly_deltas = defaultdict(Counter)
    balances = Counter()
    for sender, recipient, _, month, value in read_ordered_transfers(odd_root):
        monthly_deltas[month].update({sender: -value, recipient: value})
    for month, *metrics in sorted(arrow_to_tuples(odd_runs[name].result()[1])):
        balances.update(monthly_deltas.pop(month, {}))
        holdings = sorted((+balances).values(), reverse=True)
        gini = sum(abs(a - b) for a in holdings for b in holdings) / (
            2 * len(holdings) * sum(holdings)
        )
        top_share = sum(holdings[: math.ceil(len(holdings) / 100)]) / sum(holdings)
        assert metrics == [
            len(holdings),
            sum(holdings),
            pytest.approx(gini),
            pytest.approx(top_share),
        ]
    assert not monthly_deltas


def test_concentration_handles_tied_balances_and_months_without_holders(
    spark, tmp_path
):
    march = NEW_YEAR_2018 + 59 * SECONDS_PER_DAY
    lines = [transaction("bank", f"h{n}", 5) for n in range(101)]
    lines += [transaction(f"h{n}", "bank", 5, march) for n in range(101)]
    result_df = queries.monthly_wealth_concentration(
        spark, write_tables(tmp_path, transactions=lines)
    )
    assert sorted(collect_tuples(result_df)) == [
        (date(2018, 1, 1), 101, 505, 0, 2 / 101),
        (date(2018, 2, 1), 101, 505, 0, 2 / 101),
        (date(2018, 3, 1), 0, 0, None, None),
    ]
