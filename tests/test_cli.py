import json
import re
import shutil
from pathlib import Path

import pytest

from tallyweir import catalog, cli
from tallyweir.loading.monthly_totals import MonthlyTotals
from tallyweir.loading.settlement import SettledLedger
from tallyweir.loading.typed_tables import open_table
from tallyweir.streaming.totals import MonthlyTotalsStream
from tests.ledgers import block, report, transaction, write_exports
from tests.support import collect_tuples


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command: cli.main(command.split())


@pytest.fixture
def exports(tmp_path):
    return write_exports(
        tmp_path / "exports",
        transactions=[transaction(value=4), transaction(value=6), "damaged"],
        blocks=[block(miner="m", size=3)],
        scams=[report(1, "b")],
    )


def test_publish_single_job_with_explicit_run_time(run, exports, tmp_path, capsys):
    run_time = "20240101T000000Z"
    root_args = f"--input-root {exports} --output-root {tmp_path}"
    run(f"publish {root_args} --job top_miners --run-time {run_time}")
    run_dir = tmp_path / f"run-{run_time}"
    assert capsys.readouterr().out.strip() == str(run_dir)
    assert json.loads((run_dir / "top_miners.json").read_text()) == {
        "miner": "m",
        "total_size": 3,
    }


def test_end_to_end_from_exports_to_tables_queries_and_streams(
    spark, run, exports, tmp_path
):
    tables, warehouse, inbox, out = (tmp_path / name for name in ("t", "w", "i", "o"))
    expected = [("01 2018", 2, 10, 5.0)]
    run(f"land --input-root {exports} --tables {tables} --delivery-no 0")

    run(f"load --tables {tables} --warehouse {warehouse}")
    run(f"repair --warehouse {warehouse} --output {out}-mended")
    quarantine_df = open_table(spark, str(warehouse), "quarantine").read()
    assert collect_tuples(quarantine_df.select("reason", "line")) == [
        ("field_count", "damaged")
    ]

    for _ in range(2):
        run(f"apply --tables {tables} --warehouse {warehouse} --batch-no 1")
    assert (
        collect_tuples(MonthlyTotals(spark, str(warehouse / "monthly_totals")).read())
        == expected
    )

    run(f"query top_scams --tables {tables} --output {out}")
    assert collect_tuples(spark.read.parquet(str(out))) == [(1, 10)]
    run(f"query corrected_scam_totals --warehouse {warehouse} --output {out}-typed")
    assert collect_tuples(spark.read.parquet(f"{out}-typed")) == [(1, 10)]

    shutil.copytree(
        tables / "transaction_lines.parquet", inbox / "transaction_lines" / "first"
    )
    run(f"stream monthly_totals --inbox {inbox} --warehouse {warehouse}")
    job = MonthlyTotalsStream(spark, str(warehouse / "stream_monthly_totals"))
    assert collect_tuples(job.read()) == expected


def test_deliveries_are_received_compacted_and_compared(
    spark, run, exports, tmp_path, capsys
):
    warehouse, out = tmp_path / "w", tmp_path / "o"
    for delivery_no in (1, 2, 2):
        run(
            f"receive --input-root {exports} --warehouse {warehouse} --delivery-no {delivery_no}"
        )
    run(f"compact --warehouse {warehouse}")
    assert len(capsys.readouterr().out.splitlines()) == 2
    assert (
        len(open_table(spark, str(warehouse), "transactions").read().inputFiles()) == 1
    )

    run(f"settle --warehouse {warehouse}")
    assert SettledLedger(spark, str(warehouse / "settled")).read().count() == 2

    run(f"compare --warehouse {warehouse} --output-root {out} --as-of 2000-01-01")
    (diff_path,) = out.glob("run-*/changes-since-20000101T000000Z.json")
    rows = {
        row["result_name"]: row
        for row in map(json.loads, diff_path.read_text().splitlines())
    }
    assert rows["monthly_tx_count"]["later_amount"] == 4
    assert {row["presence"] for row in rows.values()} == {"later_only"}


def test_stream_exits_when_required_tables_option_is_missing(run):
    with pytest.raises(SystemExit, match="--tables"):
        run("stream scam_alerts --inbox in --warehouse out")


def test_list_describes_every_query(run, capsys):
    run("list")
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(catalog.queries())


def test_documentation_lists_every_query():
    text = (Path(__file__).parent.parent / "QUERIES.md").read_text()
    assert re.findall(r"^\| `(\w+)`", text, re.MULTILINE) == list(catalog.queries())
