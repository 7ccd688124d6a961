"""Community detection: groups of addresses that transact mostly with each other."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.forensics.scams import flag_reported
from tallyweir.functions import or_zero, sum_if, true_divide
from tallyweir.graph.components import connected_components
from tallyweir.graph.groups import name_groups
from tallyweir.graph.network import Network, symmetrize_links, join_endpoint_labels
from tallyweir.operators.aggregates import sum_by_key
from tallyweir.operators.joins import measured_join, skew_join
from tallyweir.storage.scratch import (
    BucketedScratchTables,
    Saved,
    materialize,
    save,
    temporary_table,
)

# Conservative size estimate for one node's row.
_ROW_BYTES = 64
# The step at which every node is in its own singleton community.
_INITIAL_STEP = -1


def louvain(links: DataFrame) -> DataFrame:
    """Assign a community ``label`` to every ``node`` in the (src, dst, weight) links.

    Implements the Louvain method (Blondel et al., 2008). At each level, nodes move to the
    neighbouring community with the highest modularity gain until convergence. Communities are then
    contracted into the next level's nodes, and this repeats until no node moves. Finally,
    disconnected communities are split into their connected components. Plain label propagation
    is unsuitable because the exchanges' labels would dominate the network.
    """
    level_links = links
    arc_count = 2 * links.count()
    previous_graph = None
    levels = []
    while True:
        buckets = BucketedScratchTables.for_rows(links.sparkSession, "node", arc_count)
        graph = buckets.save(
            buckets.arrange(_init_community_links(level_links)), weight=F.sum("weight")
        )
        if previous_graph:
            previous_graph.discard()
        if not (graph.count and (assignments := _run_local_moving(graph, buckets))):
            break
        levels.append(assignments)
        level_links = _contract(graph.rows, assignments.rows)
        arc_count = graph.count
        previous_graph = graph
    graph.discard()

    # Self-loops ensure every node gets a component, even if it has no intra-community link.
    nodes = (
        levels[0].rows if levels else symmetrize_links(links).select("node").distinct()
    )
    internal_links = nodes.selectExpr("node AS src", "node AS dst")
    if levels:
        labels = [level.rows.select("node", "label") for level in reversed(levels)]
        labelled = _with_labels(
            links, save(reduce(_propagate_labels_to_members, labels))
        )
        internal_links = internal_links.union(
            labelled.filter("src_label = dst_label").select("src", "dst")
        )
    with temporary_table(internal_links) as saved_links:
        return connected_components(saved_links)


def _init_community_links(links: DataFrame) -> DataFrame:
    """Build a level's initial node-to-community links, with one singleton community per node.

    Each row records that at ``step`` a neighbour of ``node``, linked with ``weight``, moved from
    community ``quit`` to community ``joined``. Summing these deltas gives the node's total link
    weight to each community.
    """
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    undirected_links = links.groupBy(*endpoints).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    return symmetrize_links(undirected_links, "weight").select(
        "node",
        F.col("neighbour").alias("joined"),
        F.lit(None).cast(undirected_links.schema["src"].dataType).alias("quit"),
        "weight",
        F.lit(_INITIAL_STEP).alias("step"),
    )


def _arcs(community_links: DataFrame) -> DataFrame:
    return community_links.filter(F.col("step") == _INITIAL_STEP).selectExpr(
        "node", "joined AS neighbour", "weight"
    )


def _contract(community_links: DataFrame, state: DataFrame) -> DataFrame:
    """Return inter- and intra-community links. A self-loop is stored as two arcs, like any link."""
    labels = state.select("node", "label")
    src_labelled = _hash_join(
        _arcs(community_links).filter("node <= neighbour"), labels, "node"
    ).selectExpr(
        "neighbour AS node",
        "label AS src",
        "if(node = neighbour, weight / 2, weight) AS weight",
    )
    return _hash_join(src_labelled, labels, "node").selectExpr(
        "src", "label AS dst", "weight"
    )


def _propagate_labels_to_members(
    communities: DataFrame, members: DataFrame
) -> DataFrame:
    joined = skew_join(
        members.toDF("node", "id"), communities.toDF("id", "label"), "id"
    )
    return joined.select("node", "label")


def _hash_join(
    df: DataFrame, node_lookup: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Use a shuffle hash join to avoid a sort. With one row per node, a bucket fits in memory."""
    return df.join(node_lookup.hint("shuffle_hash"), on, how)


def _with_labels(links: DataFrame, nodes: Saved) -> DataFrame:
    for endpoint in ("src", "dst"):
        labels = nodes.rows.select("node", "label").toDF(endpoint, f"{endpoint}_label")
        links = measured_join(links, labels, endpoint, nodes.count * _ROW_BYTES)
    return links


def _run_local_moving(graph: Saved, buckets: BucketedScratchTables) -> Saved | None:
    """Run local moving to convergence and return each node's ``label``, or None if no node moved.

    A node is re-evaluated only if a neighbour moved or its own move was deferred. Concurrent moves
    can cancel out each other's gain, so a move must descend a random ordering of the communities
    unless it was previously deferred. A step that does not increase modularity is retried with half
    as many moves. A single move always increases modularity, which guarantees termination.

    A community is identified by a node id, and that node's row stores the community's total degree
    as ``volume``. A node's state and community links stay in its bucket. Each step shuffles only
    its link updates, which are appended to ``graph``, and the candidate moves that survive pruning.
    """
    total_weight = graph.figures["weight"]
    arcs = _arcs(graph.rows).filter("node != neighbour")
    is_valid_link = (F.col("step") != _INITIAL_STEP) | (
        F.col("node") != F.col("joined")
    )
    singletons = sum_by_key(graph.rows, "node", "weight", "degree").selectExpr(
        "node", "degree", "node label", "degree volume", "true restless", "false waited"
    )
    volume = F.col("volume").cast("decimal(18,3)")
    sum_squared_volumes = F.sum(volume * volume)
    initial_state = state = buckets.save(singletons, squares=sum_squared_volumes)
    proposals = _propose_moves(
        _initial_modularity_gains(arcs, state.rows, total_weight), state, buckets
    )
    move_fraction = 1.0
    for step in count():
        if not proposals.count:
            break
        should_move = F.col("node") == proposals.figures["keenest"]
        if allow_concurrent_moves := move_fraction * proposals.count > 1:
            is_eligible = F.expr(
                f"waited OR xxhash64(target, {step}) < xxhash64(label, {step})"
            )
            should_move |= is_eligible & (
                F.pmod(F.xxhash64("node", F.lit(step)), 2**40) < move_fraction * 2**40
            )
        moves = proposals.rows.filter(should_move).selectExpr(
            "node", "label quit", "target joined", "degree"
        )
        link_updates = _hash_join(arcs, moves, "node").selectExpr(
            "neighbour AS node", "joined", "quit", "weight", f"{step} AS step"
        )
        graph = buckets.append(graph, buckets.arrange(link_updates))
        saved_updates = graph.rows.filter(F.col("step") == step)
        updated_nodes = _apply_moves(
            state.rows,
            moves,
            proposals.rows.filter(~should_move),
            saved_updates,
            buckets,
        )
        candidate_state = buckets.save(
            updated_nodes, gained=F.sum("gained"), squares=sum_squared_volumes
        )
        volume_penalty = candidate_state.figures["squares"] - state.figures["squares"]
        if (
            allow_concurrent_moves
            and candidate_state.figures["gained"] * total_weight <= volume_penalty
        ):
            candidate_state.discard()
            is_valid_link &= F.col("step") != step
            move_fraction /= 2
            continue
        state.discard()
        proposals.discard()
        state = candidate_state
        move_fraction = min(2 * move_fraction, 1.0)
        gains = _modularity_gains(
            graph.rows.filter(is_valid_link), state.rows, total_weight
        )
        proposals = _propose_moves(buckets.arrange(gains), state, buckets)
    proposals.discard()
    return None if state is initial_state else state


def _initial_modularity_gains(
    arcs: DataFrame, state: DataFrame, total_weight: float
) -> DataFrame:
    """Compute ``_modularity_gains`` for singleton communities, using each node's own volume."""
    candidates = _hash_join(arcs, state.filter("volume > 0"), "node").selectExpr(
        "neighbour AS node", "label AS target", "weight", "volume"
    )
    gain = F.col("weight") * total_weight - F.expr("degree * volume")
    with_degrees = _hash_join(candidates, state.select("node", "degree"), "node")
    return with_degrees.select("node", "target", gain.alias("gain")).filter("gain > 0")


def _modularity_gains(
    community_links: DataFrame, state: DataFrame, total_weight: float
) -> DataFrame:
    """For each active ``node``, return every neighbouring ``target`` with a positive ``gain``."""
    volumes = state.filter("volume > 0").selectExpr("node AS label", "volume")
    active_nodes = _hash_join(
        state.filter("restless").drop("volume"), volumes, "label"
    ).selectExpr("node", "degree", "label AS own", "volume - degree AS others")
    scaled_weight = F.col("weight") * total_weight
    own_scaled_weight = or_zero(
        F.max(F.when(F.expr("label = own"), scaled_weight)).over(
            Window.partitionBy("node")
        )
    )
    candidates = (
        _hash_join(community_links, active_nodes, "node")
        .selectExpr(
            *active_nodes.columns,
            "weight",
            "stack(2, joined, 1, quit, -1) AS (label, sign)",
        )
        .filter("label IS NOT NULL")
        .groupBy(*active_nodes.columns, "label")
        .agg(F.expr("sum(sign * weight) AS weight"), F.expr("sum(sign) AS neighbours"))
        .filter("neighbours > 0")
        .withColumn("staying", own_scaled_weight - F.expr("degree * others"))
    )
    # Volume can only reduce the gain, so most candidates can be pruned before the volume join.
    viable_candidates = candidates.filter(
        F.expr("label != own") & (scaled_weight > F.col("staying"))
    )
    gain = scaled_weight - F.expr("degree * volume") - F.col("staying")
    with_volumes = _hash_join(viable_candidates, volumes, "label").withColumnRenamed(
        "label", "target"
    )
    return with_volumes.select("node", "target", gain.alias("gain")).filter("gain > 0")


def _propose_moves(
    gains: DataFrame, state: Saved, buckets: BucketedScratchTables
) -> Saved:
    """Save the move from ``label`` to ``target`` with the highest ``gain`` per active ``node``."""
    best_moves = gains.groupBy("node").agg(F.expr("max(struct(gain, target)) AS best"))
    proposals = _hash_join(best_moves, state.rows.filter("restless"), "node").select(
        "node", "degree", "label", "waited", "best.*"
    )
    return buckets.save(proposals, keenest=F.max(F.struct("gain", "node")).node)


def _apply_moves(
    state: DataFrame,
    moves: DataFrame,
    deferred: DataFrame,
    link_updates: DataFrame,
    buckets: BucketedScratchTables,
) -> DataFrame:
    """Apply ``moves`` to the state. ``gained`` sums to the change in intra-community weight."""
    targets = moves.selectExpr("node", "joined AS target")
    assignments = _hash_join(state.drop("gained"), targets, "node", "left")
    assignments = assignments.withColumn("target", F.coalesce("target", "label"))

    # The reverse arc changes equally, but only gets its own update if both endpoints move.
    weight_delta = (
        "weight * (int(joined = target) - int(quit = label)) * if(label = target, 2, 1)"
    )
    neighbour_updates = (
        _hash_join(link_updates, assignments.select("node", "label", "target"), "node")
        .groupBy("node")
        .agg(
            F.expr("bool_or(joined != target) AS stirs"),
            F.expr(f"sum({weight_delta}) AS gained"),
        )
    )
    volume_deltas = moves.selectExpr(
        "stack(2, quit, -degree, joined, degree) AS (node, growth)"
    )
    volume_updates = sum_by_key(
        buckets.arrange(volume_deltas), "node", "growth", "growth"
    )
    for updates in (
        neighbour_updates,
        volume_updates,
        deferred.selectExpr("node", "true AS waits"),
    ):
        assignments = _hash_join(assignments, updates, "node", "left")
    return assignments.selectExpr(
        "node",
        "degree",
        "target AS label",
        "volume + ifnull(growth, 0) AS volume",
        "(stirs OR waits) IS TRUE AS restless",
        "waits IS TRUE AS waited",
        "gained",
    )


def address_communities(network: Network, reports: DataFrame) -> DataFrame:
    """Return each address's community and how much of the community's spending goes to scams.

    Links are weighted by transfer count. A community is identified by its smallest address.
    """
    links = network.links.rows
    labels = louvain(links.selectExpr("src", "dst", "transfer_count AS weight"))
    members = name_groups(network, labels, "community", "community_size")
    members = materialize(flag_reported(members, reports, "address", "is_reported"))

    spending = (
        join_endpoint_labels(links, members.select("node", "label", "is_reported"))
        .groupBy(F.col("src_label").alias("label"))
        .agg(
            sum_if(F.expr("dst_is_reported AND NOT src_is_reported"), "value").alias(
                "lost"
            ),
            F.sum("value").alias("sent"),
        )
    )
    communities = (
        members.groupBy("label")
        .agg(F.count_if("is_reported").alias("community_reported_count"))
        .join(spending, "label", "left")
    )
    return skew_join(members, communities, "label").select(
        "address",
        "is_reported",
        "community",
        "community_size",
        "community_reported_count",
        or_zero("lost").alias("community_lost_value"),
        or_zero(true_divide("lost", "sent")).alias("community_lost_share"),
    )
