"""Exact operations on collections of sets, each stored as one row per member."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions import or_zero
from tallyweir.operators.aggregates import count_by_key
from tallyweir.operators.joins import skew_join
from tallyweir.operators.ordering import ranking_order, top_per_group
from tallyweir.session import shuffle_partitions
from tallyweir.storage.scratch import materialize


def count_distinct_members(
    owner_sets: DataFrame, members: DataFrame, output_col: str
) -> DataFrame:
    """Count the distinct members in the union of each owner's sets.

    ``owner_sets`` holds distinct (owner, set) rows and ``members`` distinct (set, member) rows.
    Both are read several times. An owner's largest set is counted but never expanded, which avoids
    join fan-out for a huge set with many owners. Owners whose sets are all empty are omitted.
    """
    owner_col = owner_sets.columns[0]
    owner_sets = owner_sets.toDF("owner", "set")
    members = members.toDF("set", "member")
    with_sizes = skew_join(owner_sets, count_by_key(members, "set", "size"), "set")
    largest_sets = top_per_group(with_sizes, ["owner"], ranking_order("set", "size"))
    largest_sets = largest_sets.withColumnRenamed("set", "largest")

    other_sets = skew_join(owner_sets, largest_sets, "owner").filter("set != largest")
    candidates = skew_join(other_sets, members, "set").selectExpr(
        "owner", "largest AS set", "member"
    )
    extra_members = skew_join(candidates, members, ["set", "member"], "left_anti")
    extra_counts = extra_members.groupBy("owner").agg(
        F.count_distinct("member").alias("further")
    )
    return largest_sets.join(extra_counts, "owner", "left").select(
        F.col("owner").alias(owner_col),
        (F.col("size") + or_zero("further")).alias(output_col),
    )


def generate_candidate_pairs(
    df: DataFrame,
    keys: Sequence[str],
    item_col: str,
    group_size_col: str,
    tile_rows: int = 500,
) -> DataFrame:
    """Self-join on ``keys``, returning pairs as structs ``a`` and ``b``, smaller item first.

    This is the last step of a similarity search and expects prefiltered, selective keys. If a key
    still has many rows (``group_size_col`` is an upper bound), its pairs are split into tiles of
    about ``tile_rows`` squared, which are distributed across tasks.
    """
    payload = F.struct(
        *(name for name in df.columns if name not in (*keys, group_size_col))
    )
    num_buckets = F.ceil(F.col(group_size_col) / tile_rows)
    bucket = F.pmod(F.xxhash64(item_col), num_buckets)
    all_buckets = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    pairable = df.filter(F.col(group_size_col) > 1)
    left = pairable.select(
        *keys, payload.alias("a"), bucket.alias("_x"), all_buckets.alias("_y")
    )
    right = pairable.select(
        *keys, payload.alias("b"), bucket.alias("_y"), all_buckets.alias("_x")
    )

    # An explicit partition count stops Spark from coalescing tiles because their input is small.
    join_keys = [*keys, "_x", "_y"]
    left = left.repartition(shuffle_partitions(df.sparkSession), *join_keys)
    return (
        left.join(right, join_keys)
        .filter(f"a.{item_col} < b.{item_col}")
        .drop("_x", "_y")
    )


def find_overlapping_sets(members: DataFrame, min_overlap: int) -> DataFrame:
    """Find all pairs of sets with at least ``min_overlap`` common members.

    ``members`` holds distinct (set, member) rows and is read several times. The result has
    ``set_a`` < ``set_b``, their intersection size ``shared``, ``size_a`` and ``size_b``.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Two qualifying sets still overlap
    after excluding the ``min_overlap - 1`` most frequent members of each. These suffix members
    would generate the most pairs, so they are only checked when verifying the candidate pairs.
    """
    members = members.toDF("set", "member")
    with_frequency = materialize(
        skew_join(members, count_by_key(members, "member", "reach"), "member")
    )
    sort_key = F.struct("reach", "member")
    most_frequent = top_per_group(
        with_frequency, ["set"], [sort_key.desc()], min_overlap
    )
    most_frequent = most_frequent.groupBy("set").agg(
        F.sort_array(F.collect_list(sort_key)).alias("widest")
    )
    profiles = materialize(
        count_by_key(members, "set", "size")
        .filter(F.col("size") >= min_overlap)
        .join(most_frequent, "set")
        .select(
            "set",
            "size",
            F.get("widest", 0).alias("cutoff"),
            F.slice("widest.member", 2, min_overlap).alias("held_back"),
        )
    )

    prefixes = skew_join(with_frequency, profiles.select("set", "cutoff"), "set")
    prefixes = prefixes.filter(sort_key <= F.col("cutoff")).drop("cutoff")
    candidates = generate_candidate_pairs(prefixes, ["member"], "set", "reach")
    pairs = candidates.groupBy(
        F.col("a.set").alias("set_a"), F.col("b.set").alias("set_b")
    ).count()
    for side in "ab":
        profile = profiles.toDF(*(f"{name}_{side}" for name in profiles.columns))
        pairs = skew_join(pairs, profile, f"set_{side}")

    # Any common member not yet counted is in the suffix of the set with the lower cutoff.
    a_is_lower = F.col("cutoff_a") <= F.col("cutoff_b")
    suffix = F.when(a_is_lower, F.col("held_back_a")).otherwise(F.col("held_back_b"))
    other_set = F.when(a_is_lower, F.col("set_b")).otherwise(F.col("set_a"))
    pair_cols = ["set_a", "set_b", "size_a", "size_b", "count"]
    probes = pairs.select(
        *pair_cols, other_set.alias("set"), F.explode_outer(suffix).alias("member")
    )
    return (
        skew_join(probes, with_frequency, ["set", "member"], "left")
        .groupBy(*pair_cols)
        .agg((F.col("count") + F.count("reach")).alias("shared"))
        .filter(F.col("shared") >= min_overlap)
        .select("set_a", "set_b", "shared", "size_a", "size_b")
    )
