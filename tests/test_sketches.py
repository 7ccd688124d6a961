"""Check that sketch estimates stay within their documented error bounds."""

import hashlib
import itertools
import random
from collections import Counter, defaultdict

import pytest

from tallyweir.sketches import queries
from tests.ledgers import (
    SECONDS_PER_DAY,
    NEW_YEAR_2018,
    contract,
    transaction,
    write_tables,
)
from tests.support import new_session, records, collect_tuples


@pytest.fixture(scope="module")
def crowded_root(tmp_path_factory):
    """Write a ledger with cardinalities too high to sketch exactly and varied bytecode similarity."""
    rng = random.Random(0)
    lines = [
        transaction(
            f"s{rng.randrange(40_000)}",
            f"r{int(40_000 ** rng.random())}",
            int(rng.lognormvariate(40, 4)),
            NEW_YEAR_2018 + rng.randrange(-10, 50) * SECONDS_PER_DAY,
        )
        for _ in range(80_000)
    ]
    bytecodes = ["", "0x", "0123456789abcde", "0123456789abcdef"]
    bytecodes += ["0" * 16, "0" * 99, "\U0001f381" * 17]
    for length in (30, 200, 900, 20_000):
        code = rng.randbytes(length).hex()
        for mutation_rate in (0, 0.01, 0.05, 0.1, 0.2, 0.4):
            num_mutated = int(length * mutation_rate)
            bytecodes.append(
                "0x"
                + code[: 2 * (length - num_mutated)]
                + rng.randbytes(num_mutated).hex()
            )
    contracts = [contract("a", code) for code in bytecodes * 2]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), transactions=lines, contracts=contracts
    )


@pytest.fixture(params=["sample_root", "odd_root", "crowded_root"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def spark(spark):
    """Use small input partitions so that sketches have to be merged."""
    return new_session(spark, {"spark.sql.files.maxPartitionBytes": "200k"})


def test_active_addresses(spark, root):
    exact_rows = records(
        root,
        """SELECT period, count(*), count(DISTINCT nullif(from_address, '')),
                  count(DISTINCT nullif(to_address, ''))
           FROM (SELECT *, unnest([strftime(utc_day, '%m %Y'), strftime(utc_day, '%Y'), 'all'])
                           AS period
                 FROM transactions)
           GROUP BY period""",
    )
    result = collect_tuples(queries.approx_active_addresses(spark, root))
    for estimated, exact in zip(sorted(result), sorted(exact_rows), strict=True):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_value_quantiles(spark, root):
    values = defaultdict(list)
    for month, value in records(root, "SELECT month_start, value FROM transactions"):
        values[month].append(float(value))
    result = sorted(collect_tuples(queries.approx_value_quantiles(spark, root)))
    assert [row[:2] for row in result] == sorted(
        itertools.product(values, (25, 50, 75, 90, 99))
    )
    for month, pct, count, estimate in result:
        assert count == len(values[month]) and estimate in values[month]
        assert (
            sum(v < estimate for v in values[month]) <= (pct / 100 + 0.005) * count + 1
        )
        assert (
            sum(v <= estimate for v in values[month]) >= (pct / 100 - 0.005) * count - 1
        )


def test_heavy_recipients(spark, root):
    recipients = records(root, "SELECT year(utc_day), to_address FROM transactions")
    counts = Counter(recipients)
    year_totals = Counter(year for year, _ in recipients)
    result = collect_tuples(queries.approx_heavy_recipients(spark, root))
    heavy_hitters = {
        key for key, count in counts.items() if count >= 0.01 * year_totals[key[0]]
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in result}
    for year, address, estimate, year_count in result:
        assert year_count == year_totals[year]
        assert counts[year, address] >= 0.005 * year_count
        assert abs(estimate - counts[year, address]) <= 0.005 * year_count


def assert_near_duplicates_found(spark, root):
    shingles = {
        hashlib.sha256(code.encode()).hexdigest(): {
            code[i : i + 16] for i in range(len(code) - 15)
        }
        for (code,) in records(
            root, "SELECT bytecode FROM contracts WHERE length(bytecode) >= 16"
        )
    }
    jaccard = {}
    for a, b in itertools.combinations(sorted(shingles), 2):
        overlap = len(shingles[a] & shingles[b])
        jaccard[a, b] = overlap / (len(shingles[a]) + len(shingles[b]) - overlap)
    result = collect_tuples(queries.approx_similar_bytecode(spark, root))
    found_pairs = {row[:2] for row in result}
    expected_pairs = {pair for pair in jaccard if jaccard[pair] >= 0.8}
    assert len(found_pairs) == len(result)
    assert len(found_pairs & expected_pairs) >= 0.95 * len(expected_pairs) > 0
    for a, b, similarity in result:
        assert jaccard[a, b] >= 0.6 and similarity == pytest.approx(
            jaccard[a, b], abs=0.15
        )


def test_similar_bytecode(spark, root):
    assert_near_duplicates_found(spark, root)


def test_similar_bytecode_with_many_near_duplicates(spark, tmp_path):
    rng = random.Random(0)
    template, contracts = rng.randbytes(600), []
    for n in range(300):
        code = bytearray(template)
        for offset in rng.sample(range(600), 1 + n % 12):
            code[offset] = rng.randrange(256)
        contracts.append(contract(f"0x{n}", f"0x{code.hex()}"))
    assert_near_duplicates_found(spark, write_tables(tmp_path, contracts=contracts))
