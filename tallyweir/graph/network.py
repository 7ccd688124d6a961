"""The transfer network, with 64-bit node ids in place of addresses to reduce shuffle size."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.operators.joins import skew_join
from tallyweir.storage.scratch import Saved, save

# Cannot collide with an address's id, since the highest serial number is never assigned.
SENTINEL_NODE = -1


@dataclass(frozen=True)
class Network:
    """A graph of ``nodes`` (node, address) and ``links`` (src, dst and any attribute columns)."""

    nodes: Saved
    links: Saved


def build_network(transfers: DataFrame, serial_bits: int = 16) -> Network:
    """Aggregate transfers into one link per sender and recipient, with value and transfer_count."""
    address_links = transfers.groupBy("from_address", "to_address").agg(
        F.sum("value").alias("value"), F.count("*").alias("transfer_count")
    )
    return assign_node_ids(address_links, serial_bits)


def assign_node_ids(df: DataFrame, serial_bits: int = 16) -> Network:
    """Replace ``from_address`` and ``to_address`` with node ids.

    An id is the address hash with its lowest ``serial_bits`` bits replaced by a serial number that
    resolves hash prefix collisions. Ids are therefore unique and deterministic, and only the rare
    colliding addresses need a lookup when building the links.
    """

    def hash_prefix(address_col: str) -> Column:
        return F.xxhash64(address_col).bitwiseAND(-(1 << serial_bits))

    address_links = save(df)
    addresses = address_links.rows.selectExpr(
        "explode(array(from_address, to_address)) address"
    ).distinct()
    serial = (
        F.row_number().over(
            Window.partitionBy(hash_prefix("address")).orderBy("address")
        )
        - 1
    )
    nodes = save(
        addresses.select((hash_prefix("address") + serial).alias("node"), "address"),
        last_serial=F.max(F.col("node") - hash_prefix("address")),
    )
    max_serial = nodes.figures["last_serial"] or 0
    if max_serial >= 2**serial_bits - 1:
        raise ValueError(
            f"Too many addresses share a hash for {serial_bits} serial bits"
        )

    links = address_links.rows.withColumns(
        {"src": hash_prefix("from_address"), "dst": hash_prefix("to_address")}
    )
    if max_serial:
        colliding_nodes = save(
            nodes.rows.filter(F.col("node") != hash_prefix("address"))
        ).rows
        for endpoint, address_col in (("src", "from_address"), ("dst", "to_address")):
            links = skew_join(
                links, colliding_nodes.toDF("node", address_col), address_col, "left"
            )
            links = links.withColumn(endpoint, F.coalesce("node", endpoint)).drop(
                "node"
            )
    attribute_cols = df.drop("from_address", "to_address").columns
    return Network(
        nodes, address_links.advance(links.select("src", "dst", *attribute_cols))
    )


def join_endpoint_labels(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Join ``labels`` (one row per ``node``) to both endpoints as ``src_*`` and ``dst_*`` columns.

    Links with an unmatched endpoint are dropped.
    """
    for endpoint in ("src", "dst"):
        column_names = [
            endpoint if name == "node" else f"{endpoint}_{name}"
            for name in labels.columns
        ]
        links = skew_join(links, labels.toDF(*column_names), endpoint)
    return links


def symmetrize_links(links: DataFrame, *columns: str) -> DataFrame:
    """Return each link in both directions as (node, neighbour, is_outgoing) plus ``columns``."""
    return links.selectExpr(
        """inline(array(
            struct(src AS node, dst AS neighbour, true AS is_outgoing),
            struct(dst AS node, src AS neighbour, false AS is_outgoing)))""",
        *columns,
    )
