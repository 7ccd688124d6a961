"""Test the graph analyses against single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from functools import partial

import pytest

from tallyweir import Ledger
from tallyweir.graph import communities, components, queries, tracing
from tallyweir.graph.network import build_network
from tallyweir.operators.joins import measured_join
from tallyweir.storage import scratch
from tests.ledgers import block, report, transaction, write_tables
from tests.support import (
    LARGE_SCALE_SETTINGS,
    new_session,
    records,
    track_shuffled_rows,
    submit_concurrently,
    collect_tuples,
)

ANALYSES = (
    queries.address_components,
    queries.circular_flow_groups,
    queries.address_pagerank,
    queries.scam_exposure_score,
    queries.address_communities,
)


def tangle():
    """Build lines for a hub, one- and two-way paths, cycles, small components and non-transfers."""
    rng = random.Random(3)
    edges = [(f"r{rng.randrange(90)}", f"r{rng.randrange(90)}") for _ in range(110)]
    edges += [("hub", f"leaf{n}") for n in range(120)] + [
        ("leaf0", "hub"),
        ("r1", "hub"),
    ]
    edges += [(f"p{n}", f"p{n + 1}") for n in range(14)]
    edges += [(f"c{n}", f"c{(n + 1) % 9}") for n in range(9)] + [("c0", "w0")]
    edges += [
        edge
        for n in range(5)
        for edge in ((f"w{n}", f"w{n + 1}"), (f"w{n + 1}", f"w{n}"))
    ]
    edges += [("\uff5e", "\U0001f381"), ("\U0001f381", "\uff5e")]
    edges += [("X", "x"), (" x", "X"), ("", "x")]
    lines = [transaction(a, b, rng.choice([1, 7, 10**20, 10**30])) for a, b in edges]
    return (
        lines
        + lines[:20]
        + [transaction("p0", "x", 0), transaction("x", "c0", -1), None, ""]
    )


@pytest.fixture(scope="module", params=["sample", "tangle"])
def case(request, spark, sample_root, tmp_path_factory):
    """Return one ledger's transfers, reported addresses and a result future per analysis."""
    root, settings = sample_root, {}
    if request.param == "tangle":
        reports = [
            report(1, "p0"),
            report(2, "p0"),
            report(3, "r5"),
            report(4, "unseen"),
        ]
        root = write_tables(
            tmp_path_factory.mktemp("tangle"), transactions=tangle(), scams=reports
        )
        settings = LARGE_SCALE_SETTINGS
    futures = submit_concurrently(
        lambda query: collect_tuples(query(new_session(spark, settings), root)),
        ANALYSES,
    )
    transfers = records(root, "SELECT from_address, to_address, value FROM transfers")
    reported = {address for (address,) in records(root, "SELECT address FROM reports")}
    return [(a, b, int(value)) for a, b, value in transfers], reported, futures


def transitive_closure(edges):
    """Map each address to the set of addresses reachable from it, including itself."""
    successors = defaultdict(set)
    for a, b in edges:
        successors[a].add(b)
    reachable = {}
    for start in {address for edge in edges for address in edge}:
        visited, frontier = {start}, {start}
        while frontier:
            frontier = set().union(*(successors[a] for a in frontier)) - visited
            visited |= frontier
        reachable[start] = visited
    return reachable


def test_components(case):
    transfers, _, futures = case
    reachable = transitive_closure(
        [edge for a, b, _ in transfers for edge in ((a, b), (b, a))]
    )
    expected = [
        (address, min(group), len(group)) for address, group in reachable.items()
    ]
    assert sorted(futures[queries.address_components].result()) == sorted(expected)


def test_circular_flows(case):
    transfers, _, futures = case
    reachable = transitive_closure([(a, b) for a, b, _ in transfers])
    groups = {a: {b for b in reachable[a] if a in reachable[b]} for a in reachable}
    sent_in_group, sent = Counter(), Counter()
    for a, b, value in transfers:
        sent[a] += value
        sent_in_group[a] += value * (b in groups[a])
    expected = [
        (a, min(g), len(g), sent_in_group[a], sent[a])
        for a, g in groups.items()
        if len(g) > 1
    ]
    assert sorted(futures[queries.circular_flow_groups].result()) == sorted(expected)


def test_pagerank(case):
    transfers, _, futures = case
    addresses = {address for a, b, _ in transfers for address in (a, b)}
    sent = Counter()
    for a, _, value in transfers:
        sent[a] += value
    scores = dict.fromkeys(addresses, 1 / len(addresses))
    for _ in range(20):
        dangling_mass = sum(scores[a] for a in addresses if not sent[a])
        contributions = dict.fromkeys(addresses, dangling_mass / len(addresses))
        for a, b, value in transfers:
            contributions[b] += scores[a] * value / sent[a]
        scores = {a: 0.15 / len(addresses) + 0.85 * contributions[a] for a in addresses}
    result = futures[queries.address_pagerank].result()
    assert len(result) == len(scores) and dict(result) == pytest.approx(
        scores, rel=1e-9, abs=0
    )


def test_exposure(case):
    transfers, reported, futures = case
    addresses = {address for a, b, _ in transfers for address in (a, b)}
    received = Counter()
    for _, b, value in transfers:
        received[b] += value
    scores = {a: float(a in reported) for a in addresses}
    for _ in range(10):
        weighted_mean = defaultdict(float)
        for a, b, value in transfers:
            weighted_mean[b] += scores[a] * value / received[b]
        scores = {a: 1.0 if a in reported else weighted_mean[a] for a in addresses}
    result = futures[queries.scam_exposure_score].result()
    assert sorted(row[:2] for row in result) == sorted(
        (a, a in reported) for a in addresses
    )
    assert {a: score for a, _, score in result} == pytest.approx(
        scores, rel=1e-9, abs=0
    )


def test_communities_have_high_modularity_and_correct_aggregates(case):
    transfers, reported, futures = case
    result = futures[queries.address_communities].result()
    community = {row[0]: row[2] for row in result}
    assert len(result) == len({address for a, b, _ in transfers for address in (a, b)})

    degree_sums = Counter(
        community[address] for a, b, _ in transfers for address in (a, b)
    )
    internal_share = sum(community[a] == community[b] for a, b, _ in transfers) / len(
        transfers
    )
    assert (
        internal_share
        - sum((n / degree_sums.total()) ** 2 for n in degree_sums.values())
        > 0.45
    )

    members = defaultdict(set)
    lost = Counter()
    sent = Counter()
    for address, label in community.items():
        members[label].add(address)
    neighbors = defaultdict(set)
    for a, b, _ in transfers:
        if community[a] == community[b]:
            neighbors[a].add(b)
            neighbors[b].add(a)
    for label, group in members.items():
        visited = {label}
        while (
            frontier := {other for address in visited for other in neighbors[address]}
            - visited
        ):
            visited |= frontier
        assert visited == group
    for a, b, value in transfers:
        sent[community[a]] += value
        lost[community[a]] += value * (b in reported and a not in reported)
    for (
        address,
        is_reported,
        label,
        size,
        reported_count,
        lost_value,
        lost_share,
    ) in result:
        group = members[label]
        assert (is_reported, label, size) == (
            address in reported,
            min(group),
            len(group),
        )
        assert (reported_count, lost_value) == (len(group & reported), lost[label])
        assert lost_share == pytest.approx(lost[label] / max(sent[label], 1))


def test_cliques_sharing_a_hub_form_separate_communities(spark, tmp_path):
    cliques = [[f"{prefix}{n}" for n in range(8)] for prefix in "abcde"]
    lines = [
        transaction(a, b) for clique in cliques for a in clique for b in clique if a < b
    ]
    lines += [transaction(a, "x") for clique in cliques for a in clique] + [
        transaction("y", "z")
    ]
    result_df = queries.address_communities(
        spark, write_tables(tmp_path, transactions=lines)
    )
    expected = {a: clique[0] for clique in [*cliques, ["y", "z"]] for a in clique}
    assert (
        dict(
            collect_tuples(
                result_df.filter("address != 'x'").select("address", "community")
            )
        )
        == expected
    )


def test_louvain_converges_without_reshuffling_edges(spark_at_scale, monkeypatch):
    monkeypatch.setattr(
        communities, "measured_join", partial(measured_join, max_bytes=0)
    )
    monkeypatch.setattr(scratch, "_MOST_BUCKET_ROWS", 2000, raising=False)
    edges = [(a, b, 1) for a in range(180) for b in range(a) if a // 30 == b // 30]
    edges_df = spark_at_scale.createDataFrame(edges, "src long, dst long, weight long")
    with track_shuffled_rows(spark_at_scale) as rows_shuffled:
        labels = collect_tuples(communities.louvain(scratch.materialize(edges_df)))
    assert sorted(node for node, _ in labels) == list(range(180))
    assert len({(node // 30, label) for node, label in labels}) == 6
    assert len({label for _, label in labels}) == 6
    assert sum(rows_shuffled) < 30 * len(edges)
    assert not spark_at_scale.catalog.listTables(pattern="tallyweir_*")


def test_addresses_with_hash_collisions_get_distinct_node_ids(spark, tmp_path):
    lines = [transaction(f"a{n}", f"a{n + 1}", n + 1) for n in range(50)]
    transfers_df = Ledger.from_tables(
        spark, write_tables(tmp_path, transactions=lines)
    ).transfers()
    network = build_network(transfers_df, serial_bits=61)
    address_by_id = dict(collect_tuples(network.nodes.rows))
    edges = [
        (address_by_id[a], address_by_id[b], value)
        for a, b, value, _ in collect_tuples(network.links.rows)
    ]
    assert len(address_by_id) == 51
    assert sorted(edges) == sorted((f"a{n}", f"a{n + 1}", n + 1) for n in range(50))


@pytest.fixture
def saves(monkeypatch):
    """Record scratch folder allocations, one per materialized step."""
    calls, original = [], scratch.scratch_folder
    monkeypatch.setattr(
        scratch, "scratch_folder", lambda spark: calls.append(1) or original(spark)
    )
    return calls


def test_connected_components_converge_in_few_steps_on_long_paths(spark, saves):
    edges_df = (
        spark.range(5000).filter("id != 1999").selectExpr("id AS src", "id + 1 AS dst")
    )
    sizes_df = components.connected_components(edges_df).groupBy("label").count()
    assert sorted(row["count"] for row in sizes_df.collect()) == [2000, 3001]
    assert len(saves) < 30


def test_strongly_connected_components_converge_in_few_steps_on_long_cycles(
    spark, saves
):
    cycle_df = spark.range(1000).selectExpr("id AS a", "(id + 1) % 1000 AS b")
    path_df = spark.range(2000, 2999).selectExpr("stack(2, id, id + 1, id + 1, id)")
    edges_df = cycle_df.union(path_df).selectExpr(
        "xxhash64(a) AS src", "xxhash64(b) AS dst"
    )
    sizes_df = (
        components.strongly_connected_components(edges_df).groupBy("label").count()
    )
    assert [row["count"] for row in sizes_df.collect()] == [1000, 1000]
    assert len(saves) < 40


def test_chain_segments_resolves_long_forked_chain_in_few_steps(spark, tmp_path, saves):
    main = [block(number=n, hash=f"m{n}", parent_hash=f"m{n - 1}") for n in range(3000)]
    fork = [
        block(number=n, hash=f"x{n}", parent_hash=f"{'x' if n > 700 else 'm'}{n - 1}")
        for n in range(700, 3000)
    ]
    result = collect_tuples(
        queries.chain_segments(spark, write_tables(tmp_path, blocks=main + fork))
    )
    counts = Counter(
        (block_hash[0], root, on_main) for block_hash, _, root, on_main in result
    )
    assert counts == {("m", "m0", True): 3000, ("x", "m0", False): 2300}
    assert len(saves) < 20


def test_fund_tracing_follows_long_path_in_few_steps_and_in_time_order(
    spark, tmp_path, saves
):
    lines = [transaction(f"a{n}", f"a{n + 1}", time=n // 2) for n in range(500)]
    lines += [transaction("a500", "too early", time=248)]
    root = write_tables(tmp_path, transactions=lines * 2, scams=[report(1, "a0")])
    ledger = Ledger.from_tables(spark, root)
    traced_df = tracing.scam_fund_tracing(ledger.transfers(), ledger.reports())
    assert sorted(collect_tuples(traced_df)) == sorted(
        (f"a{n + 1}", n // 2, f"a{n}") for n in range(500)
    )
    assert len(saves) < 50


def test_path_contraction_preserves_fund_tracing_results(spark_at_scale, tmp_path):
    rng = random.Random(0)
    edges = [(max(n - rng.randint(1, 3), 0), n) for n in range(1, 200)]
    edges += [rng.sample(range(200), 2) for _ in range(25)] + [
        (300, 301),
        (301, 302),
        (302, 300),
    ]
    transfers = [
        (a, b, a + rng.randrange(12)) for a, b in [*edges, (301, 303)] for _ in range(3)
    ]
    arrival_times, expected = {0: -1, 90: -1}, {}
    for _ in edges:
        for a, b, time in transfers:
            if arrival_times.get(a, time + 1) <= time and b not in (0, 90):
                expected[f"n{b}"] = min(
                    expected.get(f"n{b}", (time, f"n{a}")), (time, f"n{a}")
                )
                arrival_times[b] = expected[f"n{b}"][0]

    lines = [transaction(f"n{a}", f"n{b}", time=time) for a, b, time in transfers]
    root = write_tables(
        tmp_path, transactions=lines, scams=[report(1, "n0"), report(2, "n90")]
    )
    traced = collect_tuples(queries.scam_fund_tracing(spark_at_scale, root))
    assert {row[0]: row[1:] for row in traced} == expected
    assert 50 < len(expected) < 198
