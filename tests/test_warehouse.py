"""Test that ingestion, compaction, settlement and publishing neither lose nor duplicate rows."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from tallyweir import Ledger
from tallyweir.loading.landing import land_delivery, landed_lines
from tallyweir.loading.queries import land_deliveries
from tallyweir.loading.settlement import SettledLedger
from tallyweir.loading.typed_tables import StoredLedger, load_table
from tallyweir.plans.comparison import publish_comparison, read_comparison
from tallyweir.sources.layouts import LAYOUTS
from tallyweir.storage.partitioned import PartitionedTable
from tests.ledgers import (
    NEW_YEAR_2018,
    SECONDS_PER_YEAR,
    block,
    make_long_hashes,
    transaction,
    write_tables,
)
from tests.support import (
    arrow_to_tuples,
    crash_at_commit,
    executed_plan,
    track_shuffle_and_output_bytes,
    records,
    collect_tuples,
)

T = NEW_YEAR_2018


def write_delivery(folder, *lines):
    folder.mkdir()
    (folder / "transactions.csv").write_text("".join(f"{line}\n" for line in lines))
    return str(folder)


@pytest.mark.parametrize("name", ["land_deliveries"])
def test_landing_ingests_each_line_once_and_parses_valid_lines(
    name, odd_runs, odd_root
):
    rows = arrow_to_tuples(odd_runs[name].result()[1])
    expected = records(
        odd_root,
        """SELECT export_name, year(delivered_at), line, typed IS NOT NULL FROM split_lines
        LEFT JOIN (SELECT 'transactions' AS export_name, line_id, true AS typed FROM transactions
            UNION ALL SELECT 'contracts', line_id, true FROM contracts
            UNION ALL SELECT 'blocks', line_id, true FROM blocks
            UNION ALL SELECT 'scams', line_id, true FROM reports) USING (export_name, line_id)
        WHERE line IS NOT NULL""",
    )
    assert Counter((*row[:2], *row[3:]) for row in rows) == Counter(expected)
    assert len({(export, landed_id) for export, _, landed_id, *_ in rows}) == len(rows)


def test_landing_preserves_lines_with_low_write_amplification(spark, tmp_path):
    lines = [transaction(hash=tx_hash) for tx_hash in make_long_hashes(1000)]
    edge_case_lines = [
        (T, "\ufefffirst"),
        (T, None),
        (T + SECONDS_PER_YEAR, "\ufeffalone"),
        (T - 1, None),
    ]
    root = write_tables(tmp_path, transactions=edge_case_lines + lines)
    with track_shuffle_and_output_bytes(spark) as bytes_written:
        landed_df = land_deliveries(spark, root)
    expected = [(2018, line, True) for line in lines]
    expected += [(2018, "\ufefffirst", False), (2019, "\ufeffalone", False)]
    assert sorted(
        collect_tuples(landed_df.select("batch_year", "line", "is_typed"))
    ) == sorted(expected)
    assert 1 < sum(bytes_written) / sum(map(len, lines)) < 2.5


def test_line_ids_are_stable_across_crashes_and_redelivery(spark, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    line = transaction()
    previous_rows = set()
    for delivery_no, (commit_no, crash_after) in enumerate(
        [(1, False), (1, True), (2, False)], start=1
    ):
        folder = write_delivery(tmp_path / f"delivery-{delivery_no}", line, line, "")
        with crash_at_commit(commit_no, crash_after):
            land_delivery(spark, folder, warehouse)
        for retry_folder in (folder, folder, str(tmp_path / "delivery-1")):
            land_delivery(spark, retry_folder, warehouse)
        rows = collect_tuples(
            landed_lines(spark, warehouse).select("line_id", "line", "is_typed")
        )
        assert len(rows) == len(
            {row[0] for row in rows}
        ) == 3 * delivery_no and previous_rows < set(rows)
        assert Counter(row[1:] for row in rows) == {
            (line, True): 2 * delivery_no,
            ("", False): delivery_no,
        }
        previous_rows = set(rows)
    assert StoredLedger.from_warehouse(spark, warehouse).transactions().count() == 6


def test_rejects_missing_unnumbered_or_out_of_order_delivery(spark, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    folder = write_delivery(tmp_path / "today", transaction())
    with pytest.raises(FileNotFoundError, match="no export"):
        land_delivery(spark, str(tmp_path / "absent-1"), warehouse)
    with pytest.raises(ValueError, match="does not end in a number"):
        land_delivery(spark, folder, warehouse)
    land_delivery(spark, folder, warehouse, 5)
    with pytest.raises(ValueError, match="cannot take 4"):
        land_delivery(spark, folder, warehouse, 4)


def test_delivery_cannot_reuse_full_load_batch_number(spark, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    folder = write_delivery(tmp_path / "0", transaction())
    ledger = Ledger.from_tables(
        spark, write_tables(tmp_path, transactions=[transaction()])
    )
    table = load_table(ledger, warehouse, "transactions")
    with pytest.raises(ValueError, match="full load"):
        land_delivery(spark, folder, warehouse)
    land_delivery(spark, folder, warehouse, 1)
    assert table.read().count() == 2


def test_next_delivery_completes_interrupted_typed_table_load(spark, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    with crash_at_commit(2):
        land_delivery(
            spark, write_delivery(tmp_path / "1", transaction(value=1)), warehouse
        )
    land_delivery(
        spark, write_delivery(tmp_path / "2", transaction(value=2)), warehouse
    )
    stored_df = StoredLedger.from_warehouse(spark, warehouse).transactions()
    assert sorted(collect_tuples(stored_df.select("value"))) == [(1,), (2,)]


def open_partitioned_table(spark, path):
    return PartitionedTable(spark, str(path), "id bigint, part int", ["part"])


def numbers(spark, start, end, tasks=2):
    return spark.range(start, end, numPartitions=tasks).selectExpr(
        "id", "int(id % 2) AS part"
    )


def ids(table):
    return sorted(row.id for row in table.read().collect())


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(spark, tmp_path):
    table = open_partitioned_table(spark, tmp_path)
    for batch_no in range(3):
        table.append(batch_no, numbers(spark, 10 * batch_no, 10 * batch_no + 10))
        snapshot_df = table.read()
        with crash_at_commit(1, after=batch_no == 1):
            table.compact("id")
        assert ids(open_partitioned_table(spark, tmp_path)) == list(
            range(10 * batch_no + 10)
        )
        table.compact("id")
        assert snapshot_df.count() == 10 * batch_no + 10
        table.free_replaced()
    table.append(1, numbers(spark, 10, 20))
    assert ids(table) == list(range(30))
    assert len(list(tmp_path.rglob("*.parquet"))) == 2
    assert "PartitionFilters: [isnotnull(part" in executed_plan(
        table.read().filter("part = 1")
    )


def test_compaction_skips_large_files_and_retains_files_from_other_runs(
    spark, tmp_path
):
    open_partitioned_table(spark, tmp_path).append(
        0, numbers(spark, 0, 20_000, tasks=1)
    )
    large_files = set(open_partitioned_table(spark, tmp_path).read().inputFiles())
    open_partitioned_table(spark, tmp_path).append(1, numbers(spark, 20_000, 20_010))
    original_files = set(tmp_path.rglob("*.parquet"))

    table = open_partitioned_table(spark, tmp_path)
    table.compact("id", target_bytes=20_000)
    table.free_replaced()
    active_files = set(table.read().inputFiles())
    assert (
        large_files < active_files
        and len(active_files) == 4
        and ids(table) == list(range(20_010))
    )
    assert original_files < set(tmp_path.rglob("*.parquet"))
    (unused_folder,) = table.unused_folders()
    assert Path(unused_folder).name.startswith("batch_00000001_0_")
    table.compact("id", target_bytes=20_000)
    assert set(table.read().inputFiles()) == active_files


def test_compaction_splits_large_partition_into_multiple_files(spark, tmp_path):
    table = open_partitioned_table(spark, tmp_path)
    table.append(0, numbers(spark, 0, 40_000, tasks=40).filter("part = 0"))
    table.compact("id", target_bytes=15_000)
    assert 1 < len(table.read().inputFiles()) < 10 and table.read().count() == 20_000


@pytest.mark.parametrize("name", ["compact_stored_transactions"])
def test_compaction_preserves_transactions_in_one_file_per_month(
    name, odd_runs, odd_root
):
    expected = records(
        odd_root,
        """SELECT month_start, count(*), count(line_id), sum(value), sum(length(input)), 1
        FROM transactions GROUP BY 1""",
    )
    assert sorted(arrow_to_tuples(odd_runs[name].result()[1])) == sorted(expected)


def test_late_block_updates_settlement_atomically(spark, tmp_path):
    def build_ledger(name, *extra_blocks):
        fork_blocks = [
            block(number=1, hash=block_hash, miner=block_hash.lower())
            for block_hash in "AB"
        ]
        tx_block_pairs = [
            ("both", "A"),
            ("both", "B"),
            ("lost", "B"),
            ("open", "Z"),
            ("open", "B"),
        ]
        lines = [
            transaction(hash=tx_hash, block_hash=block_hash)
            for tx_hash, block_hash in tx_block_pairs
        ]
        root = write_tables(
            tmp_path / name, transactions=lines, blocks=[*fork_blocks, *extra_blocks]
        )
        return Ledger.from_tables(spark, root)

    def collect_settlement_rows():
        return sorted(
            collect_tuples(
                settled_ledger.read().select("hash", "status", "miner", "confirmations")
            )
        )

    settled_ledger = SettledLedger(spark, str(tmp_path / "settled"))
    settled_ledger.refresh(build_ledger("tied"))
    assert collect_tuples(settled_ledger.orphaned.read().select("hash")) == [("lost",)]
    extended_ledger = build_ledger(
        "extended", block(number=2, hash="C", parent_hash="B")
    )
    with crash_at_commit(2):
        settled_ledger.refresh(extended_ledger)
    assert collect_settlement_rows() == [
        ("both", "confirmed", "a", 1),
        ("lost", "orphaned", None, None),
        ("open", "unconfirmed", None, None),
    ]
    settled_ledger.refresh(extended_ledger)
    assert collect_settlement_rows() == [
        (tx_hash, "confirmed", "b", 2) for tx_hash in ("both", "lost", "open")
    ]


def test_block_delivered_at_cutoff_displaces_top_miner_in_later_run(spark, tmp_path):
    blocks = [(T - 1, block(miner=f"m{size}", size=size)) for size in range(1, 11)]
    blocks += [(T, block(miner="new", size=5)), (T, block(miner="m10", size=2))]
    ledger = Ledger.from_tables(spark, write_tables(tmp_path / "lines", blocks=blocks))
    warehouse = str(tmp_path / "warehouse")
    output_dir = tmp_path / "output"
    for layout in LAYOUTS:
        load_table(ledger, warehouse, layout.name)

    cutoffs = datetime(2018, 1, 1), datetime(2024, 1, 1)
    (path,) = {
        publish_comparison(spark, warehouse, str(output_dir), *cutoffs)
        for _ in range(2)
    }
    miners_df = read_comparison(spark, path).filter("result_name = 'top_miners'")
    changed_df = miners_df.filter("amount_change IS DISTINCT FROM 0")
    assert sorted(
        collect_tuples(changed_df.select("item", "presence", "amount_change"))
    ) == [
        ("m1", "earlier_only", None),
        ("m10", "both", 2),
        ("new", "later_only", None),
    ]
    assert len(list(output_dir.glob("run-20240101T000000Z*/top_miners.json"))) == 2
