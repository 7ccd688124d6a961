"""Grouping of addresses and scams by graph connectivity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions import or_zero, sum_if
from tallyweir.graph.components import (
    connected_components,
    strongly_connected_components,
)
from tallyweir.graph.network import Network, symmetrize_links, join_endpoint_labels
from tallyweir.operators.aggregates import count_by_key
from tallyweir.operators.joins import join_totals_to_listings, skew_join
from tallyweir.plans.results import received
from tallyweir.storage.scratch import materialize


def name_groups(
    network: Network, labels: DataFrame, name_col: str, size_col: str
) -> DataFrame:
    """Add each labelled node's ``address``, and its group's smallest address and size."""
    members = labels.join(network.nodes.rows, "node")
    groups = members.groupBy("label").agg(
        F.min("address").alias(name_col), F.count("*").alias(size_col)
    )
    return skew_join(members, groups, "label")


def address_components(network: Network) -> DataFrame:
    """Return each address's connected component, ignoring transfer direction."""
    labels = connected_components(network.links.rows)
    members = name_groups(network, labels, "component", "component_size")
    return members.select("address", "component", "component_size")


def circular_flow_groups(network: Network) -> DataFrame:
    """Return addresses on transfer cycles and how much of their spending stays in their group."""
    labels = strongly_connected_components(network.links.rows)
    outgoing_links = skew_join(
        network.links.rows, labels.toDF("src", "src_label"), "src"
    )
    spending = (
        skew_join(outgoing_links, labels.toDF("dst", "dst_label"), "dst", "left")
        .groupBy(F.col("src").alias("node"))
        .agg(
            sum_if(F.col("src_label") == F.col("dst_label"), "value").alias(
                "inside_value"
            ),
            F.sum("value").alias("sent_value"),
        )
    )
    return (
        name_groups(network, labels, "group_id", "group_size")
        .filter("group_size >= 2")
        .join(spending, "node")
        .select("address", "group_id", "group_size", "inside_value", "sent_value")
    )


def transfer_triangles(network: Network) -> DataFrame:
    """Return directed 3-cycles, smallest address first, with their minimum link value.

    Each triangle is found from its lowest-degree node by pairing only that node's links to
    higher-degree nodes. Hubs have very few such links, which avoids pairing their many neighbours.
    """
    links = network.links.rows.select("src", "dst", "value")
    degrees = count_by_key(symmetrize_links(links), "node", "degree")
    oriented = materialize(
        join_endpoint_labels(links, degrees).selectExpr(
            "src",
            "dst",
            "value",
            "src_degree < dst_degree OR (src_degree = dst_degree AND src < dst) AS rises",
        )
    )
    outgoing = oriented.filter("rises").selectExpr(
        "src AS x", "dst AS y", "value AS xy"
    )
    incoming = oriented.filter("NOT rises").selectExpr(
        "dst AS x", "src AS z", "value AS zx"
    )
    wedges = outgoing.join(incoming, "x").selectExpr(
        "x", "y", "z", "least(xy, zx) AS weakest"
    )
    triangles = skew_join(wedges, links.toDF("y", "z", "yz"), ["y", "z"])
    for vertex in "xyz":
        triangles = skew_join(
            triangles, network.nodes.rows.toDF(vertex, f"address_{vertex}"), vertex
        )

    rotations = [
        F.array(*(f"address_{v}" for v in order)) for order in ("xyz", "yzx", "zxy")
    ]
    return triangles.withColumn("ring", F.least(*rotations)).selectExpr(
        "ring[0] AS address_a",
        "ring[1] AS address_b",
        "ring[2] AS address_c",
        "least(weakest, yz) AS ring_value",
    )


def scam_campaigns(scam_transactions: DataFrame, reports: DataFrame) -> DataFrame:
    """Merge scams that share addresses into campaigns, counting each address's proceeds once."""
    listings = reports.select("scam_id", "address")
    # Link each scam to the smallest scam id on its address to avoid generating all pairs.
    first_scams = materialize(
        listings.filter("address != ''")
        .groupBy("address")
        .agg(F.min("scam_id").alias("first_scam"))
    )
    links = skew_join(listings, first_scams, "address", "left").selectExpr(
        "scam_id AS src", "coalesce(first_scam, scam_id) AS dst"
    )
    labels = connected_components(materialize(links.distinct())).toDF(
        "scam_id", "label"
    )

    received_totals = join_totals_to_listings(
        received(scam_transactions), first_scams, "address"
    )
    totals_by_first_scam = (
        first_scams.selectExpr(
            "first_scam AS scam_id", "1 AS addresses", "NULL AS value"
        )
        .union(received_totals.selectExpr("first_scam", "0", "value"))
        .groupBy("scam_id")
        .agg(F.sum("addresses").alias("addresses"), F.sum("value").alias("value"))
    )
    campaigns = (
        labels.join(totals_by_first_scam, "scam_id", "left")
        .groupBy("label")
        .agg(
            F.min("scam_id").alias("campaign_id"),
            F.count("*").alias("scam_count"),
            or_zero(F.sum("addresses")).alias("address_count"),
            or_zero(F.sum("value")).alias("campaign_value"),
        )
    )
    return skew_join(labels, campaigns, "label").drop("label")
