"""Test the repair of malformed lines. All malformed input here is synthetic."""

import pytest

from tallyweir import Ledger
from tallyweir.functions import parse_hex
from tallyweir.loading.repairs import repair_quarantine
from tallyweir.loading.typed_tables import load_table
from tests.ledgers import (
    NEW_YEAR_2018,
    block,
    contract,
    report,
    transaction,
    write_tables,
)
from tests.support import crash_at_commit, collect_tuples


def make_transaction(**fields):
    return transaction(**{"hash": "h"} | fields)


# Pairs of (malformed line, expected repaired line or None if it cannot be repaired).
CASES = {
    "transactions": [
        (None, None),
        ("", None),
        (make_transaction() * 2, make_transaction()),
        (make_transaction() * 3, None),
        (make_transaction() + ",", make_transaction()),
        (make_transaction() + ",,", None),
        (
            (make_transaction(value='"1,000"', gas="0x10") + ",") * 2,
            make_transaction(value=1000, gas=16),
        ),
        (
            make_transaction(value='"007"', input='"kept"'),
            make_transaction(value=7, input='"kept"'),
        ),
        (
            make_transaction(value="00.0", gas=" 1_0", nonce="1.0"),
            make_transaction(value=0, gas=" 1_0", nonce="1.0"),
        ),
        (
            make_transaction(value=f"0x{10**38 - 1:070X}"),
            make_transaction(value=10**38 - 1),
        ),
        *(
            (make_transaction(value=text), None)
            for text in (hex(10**38), "0x", "0X1", "1.00", "-1.0", " 1.0")
        ),
        (make_transaction(gas=hex(2**63)), None),
        (
            make_transaction(time="2018-01-01 00:00:01 UTC"),
            make_transaction(time=NEW_YEAR_2018 + 1),
        ),
        (make_transaction(time="1969-12-31 23:59:59 UTC"), make_transaction(time=-1)),
        (make_transaction(time="2018-02-30 00:00:00 UTC"), None),
        (make_transaction(time="2018-01-01 24:00:00 UTC"), None),
        (make_transaction(time="1899-12-31 23:59:59 UTC"), None),
        (make_transaction(value="2018-01-01 00:00:01 UTC"), None),
    ],
    "contracts": [
        (
            contract("c", function_sighashes='"0xa,0xb"'),
            contract("c", function_sighashes="0xa;0xb"),
        )
    ],
    "blocks": [(block(size="0xfF"), block(size=255)), (block(size=""), None)],
    "scams": [
        (report(1, 'a"', name='"é, 2"', url='""'), report(1, 'a"', name="é; 2")),
        (report(1, "a", name='"x,y', status="Active"), None),
    ],
}


def test_repaired_lines_are_exported_and_others_stay_quarantined(spark, tmp_path):
    malformed_lines = {
        name: [line for line, _ in cases] for name, cases in CASES.items()
    }
    ledger = Ledger.from_tables(
        spark, write_tables(tmp_path / "lines", **malformed_lines)
    )
    warehouse = str(tmp_path / "warehouse")
    exports = str(tmp_path / "exports")
    quarantine = load_table(ledger, warehouse, "quarantine")
    quarantined_before = set(collect_tuples(quarantine.read()))
    with crash_at_commit(1):
        repair_quarantine(spark, warehouse, str(tmp_path / "stopped"))
    result = repair_quarantine(spark, warehouse, exports).collect()

    expected = {
        (name, line_id): repaired_line
        for name, cases in CASES.items()
        for line_id, (_, repaired_line) in enumerate(cases, start=1)
    }
    assert {
        (row.export_name, row.line_id): row.repaired_line for row in result
    } == expected
    assert all(row.is_repaired == (row.repaired_line is not None) for row in result)
    assert set(collect_tuples(quarantine.read())) == {
        row for row in quarantined_before if not expected[row[:2]]
    }
    valid_rows = Ledger.from_exports(spark, exports).scam_transactions().collect()
    repaired_lines = [line for _, line in CASES["transactions"] if line]
    assert sorted(row.line for row in valid_rows) == sorted(repaired_lines)


def test_repair_fails_without_quarantine_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="quarantine"):
        repair_quarantine(spark, str(tmp_path), str(tmp_path / "exports"))


def test_parse_hex_preserves_precision(spark):
    in_range_values = [0, 15, 2**63, 2**64 - 1, 2**64, 3**79, 10**38 - 1]
    cases = {
        f"{number:{fmt}}": number for number in in_range_values for fmt in ("x", "064X")
    }
    cases |= dict.fromkeys(
        [None, "", "g", "-1", "1\n", f"{10**38:x}", "F" * 32, "1" + "0" * 32]
    )
    hex_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert dict(collect_tuples(hex_df.select("text", parse_hex("text")))) == cases
