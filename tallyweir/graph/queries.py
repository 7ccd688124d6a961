"""Graph analysis queries over line tables or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tallyweir.graph import chain, communities, flows, groups, tracing
from tallyweir.graph.network import Network, build_network
from tallyweir.loading.typed_tables import open_ledger


def _network(spark: SparkSession, root: str) -> Network:
    return build_network(open_ledger(spark, root).transfers())


def address_components(spark: SparkSession, root: str) -> DataFrame:
    """Group addresses into the connected components of the transfer network."""
    return groups.address_components(_network(spark, root))


def circular_flow_groups(spark: SparkSession, root: str) -> DataFrame:
    """Find strongly connected groups of addresses, where funds can return to their sender."""
    return groups.circular_flow_groups(_network(spark, root))


def transfer_triangles(spark: SparkSession, root: str) -> DataFrame:
    """Find directed transfer cycles of three addresses."""
    transfers = open_ledger(spark, root).distinct_transfers()
    return groups.transfer_triangles(build_network(transfers))


def scam_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Merge scams that share payment addresses into campaigns, with the total value received."""
    ledger = open_ledger(spark, root)
    return groups.scam_campaigns(ledger.scam_transactions(), ledger.reports())


def address_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Score addresses by value-weighted PageRank."""
    return flows.address_pagerank(_network(spark, root))


def scam_exposure_score(spark: SparkSession, root: str) -> DataFrame:
    """Return the share of each address's income from reported scams within ten hops."""
    ledger = open_ledger(spark, root)
    return flows.scam_exposure_score(
        build_network(ledger.transfers()), ledger.reports()
    )


def scam_fund_tracing(spark: SparkSession, root: str) -> DataFrame:
    """Find when funds from a reported address could first have reached each unreported address."""
    ledger = open_ledger(spark, root)
    return tracing.scam_fund_tracing(ledger.transfers(), ledger.reports())


def chain_segments(spark: SparkSession, root: str) -> DataFrame:
    """Reconstruct contiguous chain segments and flag blocks on losing forks."""
    return chain.chain_segments(open_ledger(spark, root).distinct_blocks("number"))


def miner_fork_losses(spark: SparkSession, root: str) -> DataFrame:
    """Split each miner's blocks and block size between the main branch and losing forks."""
    return chain.miner_fork_losses(open_ledger(spark, root).distinct_blocks("number"))


def address_communities(spark: SparkSession, root: str) -> DataFrame:
    """Detect address communities and report each community's losses to scams."""
    ledger = open_ledger(spark, root)
    return communities.address_communities(
        build_network(ledger.transfers()), ledger.reports()
    )


def monthly_mining_power(spark: SparkSession, root: str) -> DataFrame:
    """Compute monthly block time and hash rate, allowing for missing blocks."""
    return chain.monthly_mining_power(
        open_ledger(spark, root).distinct_blocks("number")
    )
