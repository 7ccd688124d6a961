"""Test the analysis queries on small ledgers against hand-calculated expected results."""

from datetime import date, timedelta
from hashlib import sha256

import pytest

from tallyweir import catalog
from tallyweir.sources.layouts import BLOCK_HEX_FIELDS
from tests.ledgers import (
    SECONDS_PER_DAY,
    NEW_YEAR_2018,
    block,
    contract,
    report,
    encode_token_transfer,
    transaction,
    write_tables,
)
from tests.support import new_session, submit_concurrently, collect_tuples

T = NEW_YEAR_2018
M = NEW_YEAR_2018 + 59 * SECONDS_PER_DAY
JAN, FEB, MAR = (date(2018, month, 1) for month in (1, 2, 3))


def make_transaction(
    tx_hash,
    sender,
    nonce,
    recipient,
    value,
    time,
    gas,
    gas_price,
    block_hash,
    **extra_fields,
):
    fields = {"hash": tx_hash, "nonce": nonce, "gas": gas, "gas_price": gas_price}
    return transaction(
        sender, recipient, value, time, block_hash=block_hash, **fields, **extra_fields
    )


def make_block(block_hash, number, parent_hash, miner, size, time, tx_count, base_fee):
    return block(
        **dict.fromkeys(BLOCK_HEX_FIELDS, "0xabcd"),
        **{
            "hash": block_hash,
            "number": number,
            "parent_hash": parent_hash,
            "miner": miner,
            "size": size,
        },
        **{
            "timestamp": time,
            "transaction_count": tx_count,
            "base_fee_per_gas": base_fee,
        },
    )


# Victim `a` pays two scam addresses: `s` cashes out through `x`, and `t` returns the funds to `a`.
# The last two transaction lines are intentionally malformed.
BASE_LEDGER = {
    "transactions": [
        *[
            make_transaction(
                "h1", "a", 0, "c", 100, T, 10, 5, "B1", input="0xaaaaaaaa00"
            )
        ]
        * 2,
        make_transaction("h2", "a", 1, "s", 50, T + 10, 10, 3, "B1"),
        make_transaction("h3", "s", 0, "x", 45, T + 20, 10, 1, "B2"),
        make_transaction("h4", "x", 0, "a", 7, T + 30, 10, 2, "B9"),
        make_transaction("h5", "a", 5, "t", 20, M, 20, 4, "B3"),
        make_transaction("h6", "t", 0, "a", 20, M + 100, 20, 6, "B4"),
        make_transaction("h7", "b", 0, "S ", 9, M + 200, 20, 8, "B3"),
        make_transaction("h8", "A ", 2, "c", "bad", M, 20, 1, "B3"),
        "damaged",
    ],
    "contracts": [
        *[contract("c", "0x6001", function_sighashes="0xaaaaaaaa;0xbbbbbbbb")] * 2,
        contract("d", "0x6001"),
    ],
    "blocks": [
        make_block("B1", 1, "absent", "m", 100, T, 2, ""),
        make_block("B2", 1, "absent", "n", 40, T, 3, ""),
        make_block("B3", 2, "B2", "n", 20, M, 1, 3),
        make_block("B4", 5, "absent", "m", 40, M, 1, "n/a"),
    ],
    "scams": [
        (T + 5, report(1, "s", "Phishing", status="Active")),
        (M + 50, report(1, "t", "Phishing", status="Offline")),
        (M + 50, report(2, "t", "Scamming", status="Active")),
        (T, report(3, "u", "Phishing", status="Active")),
    ],
}
BASE_EXPECTED_RESULTS = {
    "first_transactions": [
        (1, 1, "h1", "c", 100, T),
        (2, 2, "h1", "c", 100, T),
        (3, 3, "h2", "s", 50, T + 10),
        (4, 4, "h3", "x", 45, T + 20),
        (5, 5, "h4", "a", 7, T + 30),
        (6, 6, "h5", "t", 20, M),
        (7, 7, "h6", "a", 20, M + 100),
        (8, 8, "h7", "S ", 9, M + 200),
    ],
    "monthly_ledger_summary": [
        (JAN, 5, 302, 302 / 5, 3, 4, None),
        (FEB, 0, 0, None, 0, 0, -1),
        (MAR, 3, 49, 49 / 3, 3, 3, None),
    ],
    "monthly_gas_price": [(JAN, 5, 3.2, 3, 10), (MAR, 3, 6, 6, 20)],
    "rolling_active_senders": [
        *(
            (JAN + timedelta(n), 3 * (n < 1), 3 * (n < 7), 3 * (n < 30))
            for n in range(59)
        ),
        (MAR, 3, 3, 3),
    ],
    "sender_cohort_retention": [
        (JAN, 0, 3, 3, 1),
        (JAN, 2, 1, 3, 1 / 3),
        (MAR, 0, 2, 2, 1),
    ],
    "daily_activity_spikes": [(MAR, 3, 0, "S ", 1)],
    "recipient_ranking": [
        ("c", 1, 2, 200, 100),
        ("s", 2, 1, 50, 50),
        ("x", 3, 1, 45, 45),
        ("a", 4, 2, 27, 13.5),
        ("t", 5, 1, 20, 20),
        ("S ", 6, 1, 9, 9),
    ],
    "recipient_kind_totals": [
        (period, *totals)
        for period in ("2018", "all")
        for totals in (
            ("contract", 2, 200),
            ("scam", 2, 70),
            ("other", 4, 81),
            ("all", 8, 351),
        )
    ],
    "address_daily_balance": [
        ("a", JAN, 7, 150, -143),
        ("c", JAN, 100, 0, 100),
        ("s", JAN, 50, 45, 5),
        ("x", JAN, 45, 7, 38),
        ("a", MAR, 20, 20, -143),
        ("t", MAR, 20, 20, 0),
        ("b", MAR, 0, 9, -9),
        ("S ", MAR, 9, 0, 9),
    ],
    "join_contracts": [
        (tx_line_id, contract_line_id, "c", 100, 4)
        for tx_line_id in (1, 2)
        for contract_line_id in (1, 2)
    ],
    "monthly_top_contracts": [(JAN, 1, "c", 400, None)],
    "top_contract_gas_trend": [("c", JAN, 2, 10, 10)],
    "contract_method_usage": [("c", "0xaaaaaaaa", 2, 1, 200, True)],
    "bytecode_clones": [(sha256(b"0x6001").hexdigest(), 2, "c", 2, 200)],
    "miner_ranking": [("m", 1, 2, 140, 0.7, 0.7), ("n", 2, 2, 60, 0.3, 1)],
    "monthly_miner_concentration": [
        (JAN, 2, 140, "m", 100 / 140, 1),
        (MAR, 2, 60, "m", 40 / 60, 1),
    ],
    "monthly_hex_savings": [
        (month, field, 2, 8, 4, 4 / size)
        for month, size in ((JAN, 140), (MAR, 60))
        for field in BLOCK_HEX_FIELDS
    ],
    "miner_transaction_totals": [("m", 2, 0, 4, 270, 250), ("n", 2, 0, 3, 74, 250)],
    "monthly_fee_split": [
        (JAN, 5, 160, 20, 0, 140, 1),
        (MAR, 3, 360, 120, 120, 120, 0.5),
    ],
    "join_scams": [
        (3, 1, "s", "01 18", 50, 1, "Phishing"),
        (6, 2, "t", "03 18", 20, 1, "Phishing"),
        (6, 3, "t", "03 18", 20, 2, "Scamming"),
    ],
    "monthly_scam_category_share": [
        ("Phishing", JAN, 50, 50, 50 / 302),
        ("Phishing", MAR, 20, 70, 20 / 49),
        ("Scamming", MAR, 20, 20, 20 / 49),
    ],
    "scam_profiles": [
        (1, 2, 2, 1, 70, T + 10, M, JAN),
        (2, 1, 1, 1, 20, M, M, MAR),
        (3, 1, 0, 0, 0, None, None, None),
    ],
    "repeat_scam_victims": [("a", 2, 2, 2, 70)],
    "scam_payments_by_status": [(JAN, True, "Active", 1, 50), (MAR, False, "", 1, 20)],
    "scam_cash_out_targets": [("x", 1, 1, 45, 1), ("a", 1, 2, 20, 20 / 27)],
    "wash_round_trips": [("a", "t", 2, 40, 40)],
    "pass_through_transfers": [
        ("h3", "s", 45, "h2", 50, 10),
        ("h6", "t", 20, "h5", 20, 100),
    ],
    "validation_summary": [
        ("transactions", 10, 1, 1, 8),
        ("scam_transactions", 10, 1, 1, 8),
        ("contracts", 3, 0, 0, 3),
        *((rule, 4, 0, 0, 4) for rule in ("blocks", "sized_blocks", "scams")),
    ],
    "block_number_gaps": [(3, 4, 2)],
    "sender_nonce_gaps": [("a", 3, 4, 2)],
    "block_transaction_reconciliation": [
        ("B2", 3, 1, "too_few"),
        ("B3", 1, 2, "too_many"),
        ("B9", None, 1, "missing_block"),
    ],
    "double_counting_audit": [
        ("contracts", "c", 2, 2, 1, 400, 100),
        ("scams", "t", 2, 1, 1, 40, 20),
    ],
    "scam_address_match_audit": [("s", 1, 50, 1, 9)],
    "corrected_scam_totals": [(1, 79), (2, 20), (3, 0)],
    "transfer_triangles": [("a", "s", "x", 7)],
    "scam_campaigns": [(1, 1, 2, 2, 70), (2, 1, 2, 2, 70), (3, 3, 1, 1, 0)],
    "miner_fork_losses": [("m", 1, 40, 1, 100), ("n", 2, 60, 0, 0)],
}

SHARED_CALLERS_LEDGER = {
    "transactions": [
        transaction(sender, recipient)
        for recipient, senders in {
            "c": "wxyz",
            "d": "vxyz",
            "e": "yz",
            "unlisted": "wxyz",
        }.items()
        for sender in senders * 2
    ],
    "contracts": [contract(address) for address in "cde"],
}
PAYOUTS_LEDGER = {
    "transactions": [transaction("p", f"r{n}", 5, T + n) for n in range(10)]
    + [transaction("q", f"r{n % 9}", 5, T + n) for n in range(10)]
}
ONE, TEN = (f"0x{number:040x}" for number in (1, 10))
TOKEN_TRANSFERS_LEDGER = {
    "transactions": [
        *[
            transaction(
                ONE, "t", 0, input=encode_token_transfer(10, 2**70), hash="repeated"
            )
        ]
        * 2,
        transaction(TEN, "t", 0, input=encode_token_transfer(10, 3)),
        transaction(ONE, "t", 0, input=encode_token_transfer(10, 10**38)),
        transaction(ONE, "no token", 0, input=encode_token_transfer(10, 1)),
        transaction(ONE, "t", 0, input=encode_token_transfer(10, 1), hash="revised"),
        transaction(ONE, "t", 0, hash="revised"),
    ],
    "contracts": [
        *[contract("t", is_token="True")] * 2,
        contract("no token", is_token="False"),
    ],
}
CONTRACT_CREATIONS_LEDGER = {
    "transactions": [
        transaction("p", "", input="0x60", block_number=1, hash="first"),
        transaction("q", "", input="0x60", block_number=1),
        transaction("q", "", input="0x", block_number=1),
        *[transaction("a", "c", 5)] * 2,
        transaction("a", "e", 7),
    ],
    "contracts": [
        *(contract(address, block_number=1) for address in "ccd"),
        contract("e", block_number=2),
        contract("f", "0x", block_number=1),
    ],
}
# `b` spends 10 units held for two days and 5 held for one day, then its remaining 5 plus 3 unfunded.
HOLDINGS_LEDGER = {
    "transactions": [
        transaction("a", "b", 10, T),
        transaction("a", "b", 10, T + SECONDS_PER_DAY),
        transaction("b", "c", 15, T + 2 * SECONDS_PER_DAY),
        transaction("a", "b", 4, M),
        transaction("b", "c", 8, M, transaction_index=9),
    ]
}
BLOCK_INTERVALS_LEDGER = {
    "blocks": [
        block(
            hash=block_hash,
            parent_hash=parent_hash,
            number=number,
            timestamp=timestamp,
            difficulty=60,
        )
        for block_hash, parent_hash, number, timestamp in [
            ("A", "absent", 1, T),
            ("B", "A", 2, T + 10),
            ("fork", "A", 2, T + 20),
            ("Y", "B", 8, M + 5),
            ("Z", "Y", 9, M),
        ]
        for _ in range(2)
    ]
}
CASES = {
    name: (BASE_LEDGER, expected) for name, expected in BASE_EXPECTED_RESULTS.items()
} | {
    "contracts_used_together": (SHARED_CALLERS_LEDGER, [("c", "d", 3, 3 / 5)]),
    "token_balances": (
        TOKEN_TRANSFERS_LEDGER,
        [("t", ONE, 0, 2**70, -(2**70)), ("t", TEN, 2**70 + 3, 3, 2**70)],
    ),
    "contract_deployers": (
        CONTRACT_CREATIONS_LEDGER,
        [("c", 10, "p", "first", 2, 10), ("d", 0, "p", "first", 2, 10)]
        + [("e", 7, None, None, None, None), ("f", 0, None, None, None, None)],
    ),
    "monthly_holding_time": (
        HOLDINGS_LEDGER,
        [(JAN, 15, 20, 25 / 15), (MAR, 5, 7, 58)],
    ),
    "monthly_wealth_concentration": (
        HOLDINGS_LEDGER,
        [
            (JAN, 2, 20, 1 / 4, 3 / 4),
            (FEB, 2, 20, 1 / 4, 3 / 4),
            (MAR, 2, 24, 11 / 24, 23 / 24),
        ],
    ),
    "monthly_mining_power": (
        BLOCK_INTERVALS_LEDGER,
        [(JAN, 2, 15, 20, 4), (MAR, 1, -5, -5, None)],
    ),
    "mass_payouts": (PAYOUTS_LEDGER, [("p", JAN, 5, 10, T, T + 9)]),
    "field_profile": (
        {"contracts": ["é,1,,,,", "é,01,,,,", "too,short"]},
        [("contracts", 0, 2, 0, 1, 2, 1), ("contracts", 1, 2, 0, 2, 3, 2)]
        + [("contracts", field_no, 2, 2, 1, 0, 0) for field_no in range(2, 6)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    roots = {
        name: write_tables(tmp_path_factory.mktemp(name), **CASES[name][0])
        for name in CASES
    }
    queries = catalog.queries()
    return submit_concurrently(
        lambda name: collect_tuples(queries[name](new_session(spark), roots[name])),
        CASES,
    )


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    rows, (_, expected) = results[name].result(), CASES[name]
    assert set(rows) == set(expected) and len(rows) == len(expected)


def test_every_exact_analysis_has_a_test_case():
    assert set(catalog.queries("analytics", "forensics", "quality")) <= set(CASES)
