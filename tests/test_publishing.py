"""Test the ten published results on a ledger small enough to verify by hand."""

import json
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pytest

from tallyweir import Ledger
from tallyweir.plans import jobs, results
from tallyweir.sources.layouts import BLOCKS, CONTRACTS, RULES, SCAMS, TRANSACTIONS
from tests.ledgers import (
    NEW_YEAR_2018,
    block,
    contract,
    report,
    transaction,
    write_exports,
)
from tests.support import SimulatedCrash, collect_tuples

FEBRUARY, MARCH = 1_517_443_200, 1_519_862_400
RUN_TIME = datetime(2024, 2, 29, 23, 59, 58, tzinfo=UTC)
HEX_FIELD_VALUES = {
    "sha3_uncles": "0xa",
    "logs_bloom": "0xbb",
    "transaction_root": "0xccc",
    "state_root": "0xdddd",
    "receipts_root": "0xeeeee",
}

# All lines, including the malformed ones, are synthetic test data.
LINES = {
    "transactions": [
        ",".join(TRANSACTIONS.fields),
        transaction(recipient="0xaa", value=10**19, time=NEW_YEAR_2018 - 1),
        transaction(recipient="0xaa", value=10**19 + 1, time=NEW_YEAR_2018),
        transaction(recipient="0xbb", value=5, time=FEBRUARY),
        transaction(recipient="0xbb", value=" 1_0 ", time=FEBRUARY),
        transaction(recipient="0xcc", value=7, time=FEBRUARY, gas="x"),
        transaction(recipient="0xcc", value=2, time=FEBRUARY),
        transaction(recipient="", value=4, time=MARCH),
        transaction(recipient="0xAA", value=1, time=MARCH),
        transaction(recipient="0xaa", time=MARCH)[:-1],
        transaction(recipient="0xaa", time=MARCH, hash='"a,b"'),
        transaction(recipient="0xaa", time="1.5e9"),
        transaction(recipient="0xaa", value="1.5", time=MARCH),
    ],
    "contracts": [
        ",".join(CONTRACTS.fields),
        contract("0xaa"),
        contract("0xbb"),
        contract("0xbb", "0x61"),
        contract("0xcc", function_sighashes='"f,g"'),
        contract("", "0x"),
    ],
    "blocks": [
        ",".join(BLOCKS.fields),
        block(**HEX_FIELD_VALUES, miner="0x01", size=100),
        block(**HEX_FIELD_VALUES, miner="0x01", size=50),
        block(**HEX_FIELD_VALUES | {"logs_bloom": ""}, miner="0x02", size=150),
        block(**HEX_FIELD_VALUES, miner="0x03", size="big"),
        block(**HEX_FIELD_VALUES, miner="0x03", size=999)[:-1],
    ],
    "scams": [
        ",".join(SCAMS.fields),
        report(1, "0xaa", "Scamming"),
        report(2, "0xbb", "Phishing"),
        report(3, "0xbb", "Phishing"),
        report(4, "0xcc", "Fake ICO"),
        report("02", "0xcc", "phishing"),
        report(6, "0xbb", "Scamming", name='"a,b"'),
    ],
}

COMBINED_VALUE = 2 * 10**19 + 1
EXPECTED = {
    "monthly_tx_count": [
        ("12 2017", 1),
        ("01 2018", 1),
        ("02 2018", 4),
        ("03 2018", 2),
    ],
    "monthly_avg_value": [
        ("12 2017", 1e19),
        ("01 2018", 1e19),
        ("02 2018", 6),
        ("03 2018", 2.5),
    ],
    "top_contracts": [("0xaa", COMBINED_VALUE), ("0xbb", 30), ("", 4)],
    "top_miners": [("0x01", 150), ("0x02", 150)],
    "block_hex_overhead": [
        ("sha3_uncles", 13, 5),
        ("logs_bloom", 12, 5),
        ("transaction_root", 26, 5),
        ("state_root", 24, 5),
        ("receipts_root", 31, 5),
    ],
    "top_scams": [(1, COMBINED_VALUE), (2, 17), (3, 15), (4, 2)],
    "monthly_scamming_value": [("01 18", 10**19 + 1), ("12 17", 10**19)],
    "monthly_phishing_value": [("02 18", 30)],
    "monthly_fake_ico_value": [("02 18", 2)],
    "top_scam_categories": [
        ("Scamming", COMBINED_VALUE),
        ("Phishing", 30),
        ("Fake ICO", 2),
        ("phishing", 2),
    ],
}


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("exports"), **LINES)


def read_published_results(folder):
    """Read the rows of each result file in write order, without using Spark."""
    return {
        file.stem: [
            tuple(json.loads(line).values()) for line in file.read_text().splitlines()
        ]
        for file in Path(folder).glob("*.json")
    }


def get_modification_times(folder):
    return {file: file.stat().st_mtime_ns for file in Path(folder).glob("*.json")}


def test_valid_record_count_per_rule(spark, exports):
    ledger = Ledger.from_exports(spark, exports)
    assert {rule.name: ledger.records(rule).count() for rule in RULES} == {
        "transactions": 8,
        "scam_transactions": 7,
        "contracts": 5,
        "blocks": 5,
        "sized_blocks": 3,
        "scams": 5,
    }


def test_run_publishes_all_results_in_order(spark_at_scale, exports, tmp_path):
    folder = jobs.publish_run(spark_at_scale, exports, str(tmp_path), RUN_TIME)
    assert folder == str(tmp_path / "run-20240229T235958Z")
    assert read_published_results(folder) == EXPECTED
    for name, rows in EXPECTED.items():
        assert collect_tuples(jobs.read_result(spark_at_scale, folder, name)) == rows


@pytest.mark.parametrize("job", jobs.JOBS)
def test_single_job_publishes_only_its_results(spark, exports, tmp_path, job):
    folder = jobs.publish_run(spark, exports, str(tmp_path), jobs=[job])
    assert read_published_results(folder) == {
        name: EXPECTED[name] for name in jobs.get_results_for_jobs([job])
    }


def test_empty_results_are_published(spark, tmp_path):
    folder = jobs.publish_run(
        spark, write_exports(tmp_path / "in"), str(tmp_path / "out")
    )
    assert read_published_results(folder) == {name: [] for name in EXPECTED}


def test_interrupted_run_resumes_without_rewriting_existing_results(
    spark, exports, tmp_path
):
    other_folder = jobs.publish_run(spark, exports, str(tmp_path), jobs=["top_miners"])
    original_publish_json = jobs.publish_json

    def crash_on_rankings(df, folder, file_name):
        if file_name.startswith("top_"):
            raise SimulatedCrash
        original_publish_json(df, folder, file_name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(jobs, "publish_json", crash_on_rankings)
        jobs.publish_run(spark, exports, str(tmp_path), RUN_TIME)
    folder = jobs.run_folder_path(str(tmp_path), RUN_TIME)
    mtimes_before = get_modification_times(folder) | get_modification_times(
        other_folder
    )
    assert len(mtimes_before) == 7

    for _ in range(2):
        assert jobs.publish_run(spark, exports, str(tmp_path), RUN_TIME) == folder
        assert read_published_results(folder) == EXPECTED
    assert (
        mtimes_before.items()
        <= (
            get_modification_times(folder) | get_modification_times(other_folder)
        ).items()
    )


def test_run_folder_timestamp_is_utc():
    non_utc_time = RUN_TIME.astimezone(timezone(timedelta(hours=9)))
    for run_time in (non_utc_time, RUN_TIME.replace(tzinfo=None)):
        assert (
            jobs.run_folder_path("s3a://out/", run_time)
            == "s3a://out/run-20240229T235958Z"
        )


def test_unknown_jobs_are_rejected():
    with pytest.raises(ValueError, match="top_minors"):
        jobs.get_results_for_jobs(["top_minors"])


def test_monthly_series_respects_limit(spark, exports):
    transactions_df = Ledger.from_exports(spark, exports).transactions()
    limited_df = results.monthly_tx_count(transactions_df, limit=2)
    assert collect_tuples(limited_df) == EXPECTED["monthly_tx_count"][:2]
