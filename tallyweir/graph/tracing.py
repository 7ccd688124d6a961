"""Trace funds forward in time from reported addresses.

A *temporal path* is a sequence of transfers with non-decreasing timestamps. It leaves node ``src``
at time ``departs`` and reaches ``dst`` at time ``arrives``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.forensics.scams import flag_reported, reported_addresses
from tallyweir.functions.parsing import MIN_EPOCH
from tallyweir.graph.network import assign_node_ids
from tallyweir.operators.joins import sift, skew_join
from tallyweir.operators.running import as_of_join
from tallyweir.storage.scratch import Saved, save


def scam_fund_tracing(transfers: DataFrame, reports: DataFrame) -> DataFrame:
    """Find the earliest possible arrival time and sender of scam funds for each unreported address.

    Relay chains are contracted first. Each iteration then follows the paths leaving nodes whose
    arrival time just improved, until convergence. Only those paths are shuffled.
    """
    to_unreported = flag_reported(transfers, reports, "to_address", "to_scam").filter(
        "NOT to_scam"
    )
    to_unreported = to_unreported.selectExpr(
        "from_address", "to_address", "block_timestamp AS time"
    )
    network = assign_node_ids(to_unreported)
    nodes = network.nodes.rows
    links = network.links.rows
    paths = _contract_relay_chains(links)

    origins = nodes.join(reported_addresses(reports), "address", "left_semi")
    origins = origins.selectExpr("node", f"{MIN_EPOCH}L AS reached", "true AS improved")
    frontier_size = F.count_if("improved")
    state = save(origins, size=frontier_size)
    while state.figures["size"]:
        state = state.advance(
            _relax_arrival_times(state.rows, paths.rows), size=frontier_size
        )
    paths.discard()

    senders = state.rows.join(nodes, "node").selectExpr(
        "node AS src", "reached", "address AS via"
    )
    return (
        skew_join(
            sift(links, state.rows.selectExpr("node AS src"), ["src"]), senders, "src"
        )
        .filter("time >= reached")
        .groupBy(F.col("dst").alias("node"))
        .agg(F.min(F.struct("time", "via")).alias("first"))
        .join(nodes, "node")
        .selectExpr(
            "address", "first.time AS first_reached", "first.via AS via_address"
        )
    )


def _relax_arrival_times(state: DataFrame, paths: DataFrame) -> DataFrame:
    """Update arrival times using the paths that leave a frontier node at or after ``reached``."""
    frontier = state.filter("improved").selectExpr("node AS src", "reached")
    outgoing_paths = skew_join(sift(paths, frontier, ["src"]), frontier, "src")
    return (
        state.selectExpr("node", "reached", "reached AS known")
        .union(
            outgoing_paths.filter("departs >= reached").selectExpr(
                "dst", "arrives", "NULL"
            )
        )
        .groupBy("node")
        .agg(
            F.expr("min(reached) AS reached"),
            F.expr("min(reached) IS DISTINCT FROM min(known) AS improved"),
        )
    )


def _contract_relay_chains(links: DataFrame) -> Saved:
    """Contract links into paths that start at non-relay nodes, preserving reachability and times.

    A *relay* is a node with exactly one sender, as in a chain of throwaway addresses. A transfer
    from a relay carries traced funds if and only if its latest preceding incoming transfer does,
    so the two are merged into one path. Each iteration then doubles a path's length by prepending
    the path that ends with its first transfer (pointer jumping).
    """
    relay_flags = links.groupBy("dst").agg(
        (F.min("src") == F.max("src")).alias("from_relay")
    )
    relays = relay_flags.filter("from_relay").withColumnRenamed("dst", "src")
    flagged_links = save(
        skew_join(links, relays, "src", "left").fillna(False, "from_relay")
    )
    relayed_links = flagged_links.rows.filter("from_relay").select("src", "time", "dst")
    incoming_links = flagged_links.rows.selectExpr(
        "dst AS src", "time", "src AS sender", "from_relay"
    )
    two_hop_paths = as_of_join(
        relayed_links, sift(incoming_links, relayed_links, ["src"]), "src", "time"
    )

    # A path's first transfer goes from ``src`` to ``relay``.
    start_expr = "struct(match.sender AS src, match.time AS departs, src AS relay, match.from_relay)"
    two_hop_paths = two_hop_paths.filter("match IS NOT NULL").selectExpr(
        f"{start_expr} AS start", "dst", "time AS arrives"
    )
    pending_count = F.count_if("start.from_relay")
    state = save(two_hop_paths.distinct(), pending=pending_count)
    # Bound the iterations: a path longer than the transfer count is on a cycle no funds can enter.
    for _ in range(state.figures["pending"].bit_length()):
        if not state.figures["pending"]:
            break
        pending_paths = state.rows.filter("start.from_relay")
        suffixes = pending_paths.select(
            "start.relay", "start.departs", "dst", "arrives"
        )
        prefixes = state.rows.toDF("start", "relay", "departs")
        extended_paths = skew_join(suffixes, prefixes, ["relay", "departs"]).select(
            state.rows.columns
        )
        completed_paths = state.rows.filter("NOT start.from_relay")
        state = state.advance(
            completed_paths.union(extended_paths), pending=pending_count
        )

    direct_paths = flagged_links.rows.filter("NOT from_relay")
    direct_paths = direct_paths.selectExpr(
        "src", "time AS departs", "dst", "time AS arrives"
    )
    contracted_paths = state.rows.select("start.*", "dst", "arrives").filter(
        "NOT from_relay"
    )
    paths = state.advance(
        direct_paths.union(contracted_paths.select(direct_paths.columns))
    )
    flagged_links.discard()
    return paths
