"""Value-weighted score propagation over the transfer network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.forensics.scams import flag_reported
from tallyweir.functions import or_zero, true_divide
from tallyweir.graph.network import SENTINEL_NODE, Network
from tallyweir.operators.aggregates import sum_by_key
from tallyweir.operators.joins import skew_join
from tallyweir.storage.scratch import materialize, save, temporary_table

# Iterations between checkpoints form one query plan and reuse a single shuffle of the links.
_CHECKPOINT_INTERVAL = 5


def _normalize_link_weights(links: DataFrame, endpoint: str) -> DataFrame:
    """Return each link's ``share`` of the total value at the given endpoint."""
    share = true_divide("value", "total").alias("share")
    return skew_join(links, sum_by_key(links, endpoint, "value"), endpoint).select(
        "src", "dst", share
    )


def _propagate_scores(
    shares: DataFrame, scores: DataFrame, base_scores: DataFrame, steps: int
) -> DataFrame:
    """Propagate (node, score) along (src, dst, share) links, adding ``base_scores`` each step."""
    state = None
    with temporary_table(shares.withColumnRenamed("src", "node")) as links:
        for step in range(1, steps + 1):
            contributions = skew_join(links, scores, "node").selectExpr(
                "dst", "share * score"
            )
            scores = sum_by_key(
                base_scores.union(contributions), "node", "score", "score"
            )
            if step % _CHECKPOINT_INTERVAL == 0 or step == steps:
                state = state.advance(scores) if state else save(scores)
                scores = state.rows
    return scores


def address_pagerank(
    network: Network, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute value-weighted PageRank, redistributing the scores of dangling nodes uniformly.

    A score is the sum of incoming contributions plus a base score common to all addresses. A
    sentinel node holds that base: dangling nodes (addresses that send nothing) link to it, and its
    outgoing links aggregate those of all nodes. This avoids a global aggregation in each iteration.
    """
    nodes = network.nodes.rows
    uniform_share = 1 / max(network.nodes.count, 1)
    shares = materialize(_normalize_link_weights(network.links.rows, "src"))
    dangling_nodes = nodes.join(
        shares.selectExpr("src AS node").distinct(), "node", "left_anti"
    )
    shares = shares.union(
        dangling_nodes.select("node", F.lit(SENTINEL_NODE), F.lit(uniform_share))
    )
    shares = shares.union(
        sum_by_key(shares, "dst", "share").select(F.lit(SENTINEL_NODE), "*")
    )

    def build_sentinel_df(score: float) -> DataFrame:
        sentinel = nodes.sparkSession.range(
            SENTINEL_NODE, SENTINEL_NODE + 1, numPartitions=1
        )
        return sentinel.toDF("node").withColumn("score", F.lit(score))

    damped = shares.withColumn("share", F.col("share") * damping)
    scores = _propagate_scores(
        damped,
        build_sentinel_df(uniform_share),
        build_sentinel_df((1 - damping) * uniform_share),
        steps,
    )
    final_base_score = scores.filter(F.col("node") == SENTINEL_NODE).first()["score"]
    scored = nodes.join(scores, "node", "left")
    return scored.select(
        "address", (or_zero("score") + final_base_score).alias("score")
    )


def scam_exposure_score(
    network: Network, reports: DataFrame, steps: int = 10
) -> DataFrame:
    """Return the share of each address's income from reported addresses within ``steps`` hops."""
    nodes = materialize(
        flag_reported(network.nodes.rows, reports, "address", "is_reported")
    )
    reported = nodes.filter("is_reported").selectExpr("node", "1D AS score")
    inflows = _normalize_link_weights(network.links.rows, "dst")
    inflows = skew_join(inflows, reported.selectExpr("node AS dst"), "dst", "left_anti")
    scored = nodes.join(
        _propagate_scores(inflows, reported, reported, steps), "node", "left"
    )
    return scored.select("address", "is_reported", or_zero("score").alias("exposure"))
