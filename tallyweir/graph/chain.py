"""Chain segment and fork analysis based on block parent links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions import month_start, sum_if, true_divide
from tallyweir.operators.joins import skew_join
from tallyweir.operators.ordering import add_ordered_id
from tallyweir.storage.scratch import materialize, save


def chain_segments(distinct_blocks: DataFrame) -> DataFrame:
    """Find each block's root and whether the block is on the main branch or a stale fork.

    The main branch leads to the root's highest descendant, with ties broken by smallest hash.
    """
    blocks = _with_ids(distinct_blocks)
    resolved = blocks.drop("number").join(_with_root_and_tip(blocks), "id")
    roots = resolved.filter("id = ancestor").selectExpr(
        "ancestor", "hash root_hash", "tip root_tip"
    )
    return skew_join(resolved, roots, "ancestor").selectExpr(
        "hash", "number", "root_hash", "tip = root_tip AS on_main_branch"
    )


def _with_ids(distinct_blocks: DataFrame, *extra_cols: str) -> DataFrame:
    """Assign each block a 64-bit ``id`` that preserves hash order within each block height."""
    projected = distinct_blocks.select("hash", "number", "parent_hash", *extra_cols)
    return materialize(add_ordered_id(projected, ["number", "hash"], "id"))


def _with_parent(
    blocks: DataFrame, *parent_exprs: str, how: str = "inner"
) -> DataFrame:
    """Add ``parent_exprs`` from each block's parent, joined on parent hash and height minus one."""
    children = blocks.withColumn("parent_number", F.try_subtract("number", F.lit(1)))
    parents = blocks.selectExpr(
        "hash AS parent_hash", "number AS parent_number", *parent_exprs
    )
    return skew_join(children, parents, ["parent_hash", "parent_number"], how)


def _with_root_and_tip(blocks: DataFrame) -> DataFrame:
    """Find each block's root (``ancestor``) and highest descendant (the minimum ``tip`` struct).

    Uses pointer jumping: in each iteration a block propagates its best known tip to its ancestor
    and doubles its pointer distance, so a million-block chain takes twenty iterations. The
    iteration state holds ids rather than hashes.
    """
    initial_state = _with_parent(blocks, "id AS parent", how="left").selectExpr(
        "id",
        "number",
        "coalesce(parent, id) AS ancestor",
        "parent IS NOT NULL AS climbing",
        "struct(~number AS depth, id) AS tip",
    )

    active_count = F.count_if("climbing")
    state = save(initial_state, climbers=active_count)
    while state.figures["climbers"]:
        state = state.advance(_jump_pointers(state.rows), climbers=active_count)
    return state.rows


def _jump_pointers(state: DataFrame) -> DataFrame:
    """Double each pointer's distance. Blocks that overshoot point to the root and go inactive."""
    active = state.filter("climbing")
    ancestor_pointers = state.selectExpr(
        "id AS ancestor", "ancestor AS further", "climbing"
    )
    advanced = skew_join(
        active.drop("climbing"), ancestor_pointers, "ancestor"
    ).selectExpr("id", "number", "further AS ancestor", "climbing", "tip")
    tip_updates = active.groupBy(F.col("ancestor").alias("id")).agg(
        F.min("tip").alias("offered")
    )
    return (
        advanced.unionByName(state.filter("NOT climbing"))
        .join(tip_updates, "id", "left")
        .withColumn("tip", F.least("tip", "offered"))
        .drop("offered")
    )


def resolve_forks(distinct_blocks: DataFrame, *extra_cols: str) -> DataFrame:
    """Return blocks with ``extra_cols``, ``tip_number`` and a canonical flag, ``has_won``.

    Each height has one canonical block, even if the competing blocks' parent is missing from the
    export: the block with the highest descendant, with ties broken by smallest descendant hash.
    """
    blocks = _with_ids(distinct_blocks, *extra_cols)
    tips = _with_root_and_tip(blocks)
    canonical_blocks = tips.groupBy("number").agg(F.min_by("id", "tip").alias("id"))
    return (
        blocks.join(tips.selectExpr("id", "~tip.depth AS tip_number"), "id")
        .join(canonical_blocks.selectExpr("id", "true AS has_won"), "id", "left")
        .fillna(False, ["has_won"])
        .drop("id")
    )


def miner_fork_losses(distinct_blocks: DataFrame) -> DataFrame:
    """Compute the count and total size of each miner's canonical and stale blocks."""
    is_canonical = F.col("has_won")
    return (
        resolve_forks(distinct_blocks, "miner", "size")
        .groupBy("miner")
        .agg(
            F.count_if(is_canonical).alias("main_block_count"),
            sum_if(is_canonical, "size").alias("main_size"),
            F.count_if(~is_canonical).alias("lost_block_count"),
            sum_if(~is_canonical, "size").alias("lost_size"),
        )
    )


def monthly_mining_power(distinct_blocks: DataFrame) -> DataFrame:
    """Compute monthly block intervals in seconds and the hash rate (difficulty per second).

    Blocks whose parent is missing from the export are excluded, so no interval spans a gap. Stale
    blocks are included, since they also represent mining work. The rate is null unless the sum of
    the intervals is positive.
    """
    projected = distinct_blocks.select(
        "hash", "number", "parent_hash", "timestamp", "difficulty"
    )
    timestamped_blocks = materialize(projected.filter(F.isnotnull("timestamp")))
    interval = F.col("timestamp") - F.col("parent_time")
    seconds = F.sum(interval)
    return (
        _with_parent(timestamped_blocks, "timestamp AS parent_time")
        .filter(F.isnotnull("difficulty"))
        .groupBy(month_start("timestamp").alias("month_start"))
        .agg(
            F.count("*").alias("step_count"),
            true_divide(seconds, F.count("*")).alias("avg_interval"),
            F.max(interval).alias("max_interval"),
            F.when(seconds > 0, true_divide(F.sum("difficulty"), seconds)).alias(
                "work_per_second"
            ),
        )
    )
