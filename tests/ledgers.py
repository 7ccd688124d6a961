"""Builders for small test ledgers. All lines, including the malformed ones, are synthetic."""

import itertools
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tallyweir.sources.layouts import BLOCKS, CONTRACTS, LAYOUTS, SCAMS, TRANSACTIONS

NEW_YEAR_2018 = 1_514_764_800
SECONDS_PER_DAY = 86_400
SECONDS_PER_YEAR = 365 * SECONDS_PER_DAY
COIN = 10**18

_hash_counter = itertools.count()


def _format_line(layout, fields):
    assert set(fields) <= set(layout.fields)
    return ",".join(str(fields.get(name, "")) for name in layout.fields)


def transaction(sender="a", recipient="b", value=1, time=NEW_YEAR_2018, **fields):
    defaults = {
        "hash": f"0x{next(_hash_counter):x}",
        "gas": 21000,
        "gas_price": 1,
        "input": "0x",
    }
    transfer_fields = {"from_address": sender, "to_address": recipient, "value": value}
    return _format_line(
        TRANSACTIONS, defaults | transfer_fields | {"block_timestamp": time} | fields
    )


def make_long_hashes(count, digits=2000):
    """Generate random hex strings long enough to dominate the row size."""
    rng = random.Random(0)
    return [rng.randbytes(digits // 2).hex() for _ in range(count)]


def encode_token_transfer(recipient, amount):
    """Encode ERC-20 transfer call data from an integer recipient address and amount."""
    return f"0xa9059cbb{recipient:064X}{amount:064x}"


def contract(address, bytecode="0x60", **fields):
    return _format_line(CONTRACTS, {"address": address, "bytecode": bytecode} | fields)


def block(**fields):
    return _format_line(BLOCKS, fields)


def report(scam_id, address, category="Phishing", **fields):
    return _format_line(
        SCAMS, {"scam_id": scam_id, "address": address, "category": category} | fields
    )


def write_line_file(path, lines, first_id=1):
    """Write lines to Parquet. Each is a string or a (delivery time in epoch seconds, string) pair."""
    timed_lines = [
        line if isinstance(line, tuple) else (NEW_YEAR_2018, line) for line in lines
    ]
    epoch = datetime.fromtimestamp(0, UTC)
    timestamps = [epoch + timedelta(seconds=time) for time, _ in timed_lines]
    columns = {
        "line_id": pa.array(range(first_id, first_id + len(timed_lines)), pa.int64()),
        "delivered_at": pa.array(timestamps, pa.timestamp("us", "UTC")),
        "line": pa.array([line for _, line in timed_lines], pa.string()),
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path, row_group_size=20_000)


def write_tables(root, **lines):
    """Write the four line tables from lines keyed by export name, and return the root path."""
    for layout in LAYOUTS:
        write_line_file(
            root / f"{layout.line_table}.parquet", lines.get(layout.name, [])
        )
    return str(root)


def write_exports(root, **lines):
    root.mkdir(exist_ok=True)
    for layout in LAYOUTS:
        text = "".join(f"{line}\n" for line in lines.get(layout.name, []))
        (root / f"{layout.name}.csv").write_text(text, encoding="utf-8")
    return str(root)


def make_edge_case_ledger(seed=1):
    """Build a ledger with many ties, duplicates, boundary times, huge values and malformed lines."""
    rng = random.Random(seed)
    choice = rng.choice
    plain_addresses = [f"0x{n:02x}" for n in range(24)]
    addresses = [*plain_addresses, "", " ", "0X0A", " 0x01", "0x02 ", "\ufeff0x03", "É"]
    # These two sort in opposite orders by code point and by UTF-16 code unit.
    addresses += ["\uff5e", "\U0001f381"]
    invalid_integers = [
        "",
        "1.0",
        "1e3",
        "0x10",
        '"1"',
        "1__0",
        "_1",
        "1_",
        "+-1",
        "\u0661",
        "1\u2028",
    ]
    base_timestamps = [
        NEW_YEAR_2018 + days * SECONDS_PER_DAY
        for days in (-400, -31, 0, 1, 2, 31, 59, 150, 365, 800)
    ]
    offsets = [-1, 0, 0, 1, 1799, 1800, 1801, 3600, 3601, SECONDS_PER_DAY - 1]
    delays = [
        0,
        0,
        0.000001,
        600,
        3599.5,
        3600,
        3601,
        SECONDS_PER_DAY,
        SECONDS_PER_DAY + 1,
        -SECONDS_PER_DAY,
        40 * SECONDS_PER_DAY,
        2 * SECONDS_PER_YEAR,
    ]
    values = [0, -5, 9, 10, 10, 89, 90, 100, 100, 3 * COIN, 7 * COIN, 10 * COIN, 2**64]
    values += [10**35 + 1, 10**35 + 2]

    def random_address():
        return "0x00" if rng.random() < 1 / 3 else choice(addresses)

    def fuzz_integer(number, overflow_value=2**63):
        if rng.random() < 0.85:
            return number
        valid_formats = [
            f" {number}\t",
            f"{number:+}",
            f"{number:_}",
            f"{number:050}",
            f"\v{number}\f",
        ]
        return choice(
            [choice(valid_formats), choice([*invalid_integers, overflow_value])]
        )

    def random_timestamp():
        return choice(base_timestamps) + choice(offsets)

    def simulate_delivery(layout, timed_lines):
        lines = [(time + choice(delays), line) for time, line in timed_lines]
        lines += [
            (time + choice(delays), line)
            for time, line in rng.sample(lines, len(lines) // 8)
        ]
        base_line = lines[0][1]
        malformed_lines = [
            None,
            "",
            ",".join(layout.fields),
            base_line + ",",
            base_line.rpartition(",")[0],
            base_line * 2,
        ]
        lines += [(random_timestamp(), line) for line in malformed_lines]
        rng.shuffle(lines)
        return lines

    def random_transaction(time, **overrides):
        fields = {
            "sender": random_address(),
            "recipient": random_address(),
            "value": fuzz_integer(choice(values), 10**38),
            "time": fuzz_integer(time, 253_402_300_800),
            "hash": choice(["", *[f"0x{rng.randrange(3000):x}"] * 30]),
            "nonce": fuzz_integer(rng.randrange(5)),
            "block_hash": choice(["", *[f"b{rng.randrange(70)}"] * 20]),
            "gas": fuzz_integer(choice([0, 21000, 90000, 2**62])),
            "gas_price": fuzz_integer(choice([0, -1, 5, 5, 20, 10**12])),
            "input": choice(
                ["", "0x", "0xaaaaaaa", "0xaaaaaaaa", "0xaaaaaaaa00", "0xbbbbbbbb11"]
            ),
        }
        return transaction(**fields | overrides)

    transactions = [
        (time := random_timestamp(), random_transaction(time)) for _ in range(900)
    ]
    # A month in 1918 has the same short label as the corresponding month in 2018.
    transactions.append(
        (random_timestamp(), transaction("0x05", "0x00", 7, -1_640_995_200))
    )
    for count in (9, 10):
        transactions += [
            (0.5, transaction("0x07", recipient, count))
            for recipient in plain_addresses[10 : 10 + count]
        ]

    blocks = []
    for _ in range(110):
        number, time = rng.randrange(60), random_timestamp()
        fork = choice(["b", "b", "b", "f"])
        line = block(
            number=fuzz_integer(number),
            hash=choice(["", *[f"{fork}{number}"] * 20]),
            parent_hash=f"{choice(['b', 'b', fork])}{number - choice([1] * 9 + [0, 2])}",
            sha3_uncles=choice(["", "0x", "0xab", "\U0001f381"]),
            logs_bloom="0x" + "0" * rng.randrange(9),
            state_root=choice(["0xabc", "abc"]),
            miner=choice([random_address(), "0x01", ""]),
            difficulty=fuzz_integer(10**30),
            size=fuzz_integer(choice([0, -100, 100, 100, 200, 2**55])),
            gas_limit=fuzz_integer(choice([0, 30])),
            gas_used=fuzz_integer(10),
            timestamp=fuzz_integer(time),
            transaction_count=fuzz_integer(choice([0, 11, 12, 13])),
        )
        blocks.append((time, line))

    contracts = [
        contract(
            choice([random_address(), choice(plain_addresses)]),
            choice(
                [
                    "",
                    "0x",
                    "0x60",
                    "0x60",
                    "0x61",
                    "0x" + "6080" * 20,
                    "0x" + "6080" * 20 + "é",
                ]
            ),
            function_sighashes=choice(["", "0xaaaaaaaa", "0xbbbbbbbb;;0xAAAAAAAA"]),
            is_token=choice(["True", "FALSE", "", " true", "1"]),
            block_number=fuzz_integer(3),
        )
        for _ in range(45)
    ]
    reports = [
        report(
            fuzz_integer(rng.randrange(-2, 25)),
            (
                choice([random_address(), "0x00", "0x01"])
                if n % 3 == 0
                else f"0x{n % 7 + 8:02x}"
            ),
            choice(["Scamming", "Phishing", "Fake ICO", "phishing", "Phishing ", ""]),
            status=choice(["Active", "Offline", ""]),
        )
        for n in range(36)
    ]
    reports += [
        report(1, "0x00", status=choice(["Active", "Offline"])) for _ in range(20)
    ]
    reports += [report(30, ""), report(31, ""), report(32, "never paid")]
    nonce_gap_transactions = [
        transaction(sender, nonce=nonce)
        for sender, nonce in (("0x00", 7), (" 0X00", 12))
    ]
    contract_calls = [
        transaction(
            f"0x{n % 2:040x}",
            "0x01",
            0,
            input=encode_token_transfer(n % 3 * 11, amount),
        )
        for n, amount in enumerate(
            [0, 7, 2**63, 2**64 + 1, 10**37 + 1, 10**38, 2**256 - 1]
        )
    ]
    contract_calls += [
        transaction(sender, "", 0, input="0x60", block_number=3)
        for sender in plain_addresses[2:4]
    ]
    token_contract = contract("0x01", is_token="true")
    return {
        "transactions": simulate_delivery(TRANSACTIONS, transactions)
        + nonce_gap_transactions
        + contract_calls,
        "blocks": simulate_delivery(BLOCKS, blocks),
        "contracts": simulate_delivery(
            CONTRACTS, [(random_timestamp(), line) for line in contracts]
        )
        + [token_contract],
        "scams": simulate_delivery(
            SCAMS, [(random_timestamp(), line) for line in reports]
        ),
    }
