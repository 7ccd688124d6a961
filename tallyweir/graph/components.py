"""Connected and strongly connected components of a graph with 64-bit node ids."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.graph.network import symmetrize_links, join_endpoint_labels
from tallyweir.operators.joins import measured_join, skew_join
from tallyweir.storage.scratch import Saved, materialize, save

# Five longs: the node id, its two labels and their previous values.
_STATE_ROW_BYTES = 5 * 8


def connected_components(links: DataFrame) -> DataFrame:
    """Assign every ``node`` in the (src, dst) links a ``label`` unique to its connected component.

    Implements local contraction (Łącki, Mirrokni and Włodarczyk, 2018). Each node is merged into the
    node with the smallest hash within two hops. The graph shrinks by a constant factor per
    iteration, so even long paths converge quickly. ``links`` is read several times.
    """
    node_mappings = [save(_min_neighbourhood_hash(links))]
    remaining = save(_contract(links, node_mappings[0].rows))
    while remaining.count:
        node_mappings.append(save(_min_neighbourhood_hash(remaining.rows)))
        remaining = remaining.advance(_contract(remaining.rows, node_mappings[-1].rows))

    # A component is identified by the step at which it became a single node, and that node's id.
    labels_by_step = [
        mapping.rows.select(
            "node", F.struct(F.lit(step).alias("step"), "id").alias("label")
        )
        for step, mapping in enumerate(node_mappings)
    ]
    labels = materialize(reduce(_propagate_labels_to_members, reversed(labels_by_step)))
    for table in (*node_mappings, remaining):
        table.discard()
    return labels


def _min_neighbourhood_hash(links: DataFrame) -> DataFrame:
    # On a single 64-bit value xxhash64 is one-to-one, so a hash can serve as the merged node's id.
    arcs = symmetrize_links(links)
    min_hash = F.min(F.least(F.xxhash64("node"), F.xxhash64("neighbour")))
    one_hop = arcs.groupBy("neighbour").agg(min_hash.alias("id"))
    return (
        skew_join(arcs, one_hop, "neighbour")
        .groupBy("node")
        .agg(F.min("id").alias("id"))
    )


def _contract(links: DataFrame, node_mapping: DataFrame) -> DataFrame:
    return (
        join_endpoint_labels(links, node_mapping)
        .filter("src_id != dst_id")
        .selectExpr("least(src_id, dst_id) AS src", "greatest(src_id, dst_id) AS dst")
        .distinct()
    )


def _propagate_labels_to_members(merged: DataFrame, members: DataFrame) -> DataFrame:
    members = members.withColumn("id", F.col("label.id"))
    joined = skew_join(members, merged.toDF("id", "later_label"), "id", "left")
    return joined.select("node", F.coalesce("later_label", "label").alias("label"))


def strongly_connected_components(links: DataFrame) -> DataFrame:
    """Assign a common ``label`` to nodes that are mutually reachable along the (src, dst) links.

    A node that is not on a cycle either gets a unique label or is omitted. Each pass finds every
    node's smallest ancestor and descendant. If they are equal, that id is the node's component.
    Links whose endpoints differ in either value cannot be on a cycle and are dropped. Node ids
    should be randomly ordered.
    """
    component_dfs = [links.selectExpr("src AS node", "src AS label").filter("false")]
    remaining = save(_trim(links))
    while remaining.count:
        min_labels = _find_min_reachable_labels(remaining.rows)
        is_resolved = F.col("ancestor") == F.col("descendant")
        component_dfs.append(min_labels.filter(is_resolved).select("node", "ancestor"))
        unresolved_links = join_endpoint_labels(
            remaining.rows, min_labels.filter(~is_resolved)
        ).filter("src_ancestor = dst_ancestor AND src_descendant = dst_descendant")
        remaining = _trim_iteratively(
            remaining.advance(unresolved_links.select("src", "dst"))
        )
    remaining.discard()
    return reduce(DataFrame.union, component_dfs)


def _trim(links: DataFrame) -> DataFrame:
    """Drop the links of source and sink nodes, which only send or only receive."""
    arcs_by_node = symmetrize_links(links).groupBy("node")
    internal_nodes = arcs_by_node.agg(
        F.expr("min(is_outgoing) != max(is_outgoing) AS ok")
    ).filter("ok")
    return join_endpoint_labels(links, internal_nodes.select("node")).select(
        "src", "dst"
    )


def _trim_iteratively(links: Saved) -> Saved:
    while links.count:
        count_before = links.count
        links = links.advance(_trim(links.rows))
        if links.count > count_before * 2 / 3:
            break
    return links


def _find_min_reachable_labels(links: DataFrame) -> DataFrame:
    """Return each node's smallest ``ancestor`` and ``descendant``, including the node itself."""
    arcs = symmetrize_links(links)
    has_changed = F.expr("ancestor < old_ancestor OR descendant < old_descendant")
    initial_state = arcs.groupBy("node").agg(
        F.expr(
            "least(node, min(neighbour) FILTER (WHERE NOT is_outgoing)) AS ancestor"
        ),
        F.expr("least(node, min(neighbour) FILTER (WHERE is_outgoing)) AS descendant"),
        F.expr("node AS old_ancestor"),
        F.expr("node AS old_descendant"),
    )
    state = save(initial_state, changes=F.count_if(has_changed))
    while changed_count := state.figures["changes"]:
        changed = state.rows.filter(has_changed)
        to_neighbours = measured_join(
            arcs, changed, "node", changed_count * _STATE_ROW_BYTES
        )
        next_state = _propagate_min_labels(state.rows, changed, to_neighbours)
        state = state.advance(next_state, changes=F.count_if(has_changed))
    return state.rows.select("node", "ancestor", "descendant")


def _propagate_min_labels(
    state: DataFrame, changed: DataFrame, to_neighbours: DataFrame
) -> DataFrame:
    """Propagate ancestor labels forward and descendant labels backward along links and shortcuts.

    A node's known ancestor and descendant act as shortcuts (pointer jumping), so labels traverse
    a long chain in a few iterations.
    """
    shortcut_arcs = state.selectExpr(
        "node AS neighbour",
        "stack(2, ancestor, true, descendant, false) AS (node, is_outgoing)",
    )
    shortcut_updates = changed.selectExpr(
        "ancestor",
        "descendant",
        "stack(2, old_descendant, true, old_ancestor, false) AS (neighbour, is_outgoing)",
    )
    sources = (to_neighbours, skew_join(shortcut_arcs, state, "node"), shortcut_updates)
    label_exprs = (
        "if(is_outgoing, ancestor, NULL)",
        "if(is_outgoing, NULL, descendant)",
    )
    messages = [
        source.selectExpr("neighbour", *label_exprs, "false") for source in sources
    ]
    current_labels = state.selectExpr(
        "node", "ancestor", "descendant", "true AS is_own"
    )
    return (
        reduce(DataFrame.union, messages, current_labels)
        .groupBy("node")
        .agg(
            F.expr("min(ancestor) AS ancestor"),
            F.expr("min(descendant) AS descendant"),
            F.expr("min(ancestor) FILTER (WHERE is_own) AS old_ancestor"),
            F.expr("min(descendant) FILTER (WHERE is_own) AS old_descendant"),
        )
    )
