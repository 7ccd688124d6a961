import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyweir.operators import running
from tallyweir.operators.joins import broadcast_lookup, sift, skew_join
from tallyweir.operators.ordering import sort_by_key, sort_by_measure, top_per_group
from tallyweir.operators.sets import (
    generate_candidate_pairs,
    find_overlapping_sets,
    count_distinct_members,
)
from tallyweir.storage.scratch import materialize
from tests.support import (
    LARGE_SCALE_SETTINGS,
    executed_plan,
    new_session,
    track_rows_read,
    track_shuffled_rows,
    collect_tuples,
)


def make_skewed_df(spark, num_rows=30_000):
    """Return a DataFrame in which half of the rows share one key."""
    return spark.range(0, num_rows, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id % 997) AS k", "id"
    )


def partition_sizes(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def test_sorts_break_ties_by_code_point(spark):
    df = spark.createDataFrame(
        [("b", 1), ("a", 1), ("B", 1), ("c", 2)], "k string, m int"
    )
    assert [row.k for row in sort_by_measure(df, "k", "m").collect()] == [
        "c",
        "B",
        "a",
        "b",
    ]
    assert [row.k for row in sort_by_key(df, "k").collect()] == ["B", "a", "b", "c"]
    assert [row.k for row in sort_by_key(df, "k", limit=2).collect()] == ["B", "a"]


def test_top_per_group_limits_groups_before_shuffle(spark):
    plan = executed_plan(top_per_group(make_skewed_df(spark), ["k"], ["id"], 2))
    assert "Partial" in plan.partition("Exchange")[2]


def test_skew_join_splits_hot_key_between_aggregations(spark):
    small_partition_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "32",
    }
    df = make_skewed_df(
        new_session(spark, LARGE_SCALE_SETTINGS | small_partition_settings)
    )
    counts_df = df.groupBy("k").count()
    baseline_df, skew_join_df = (
        joined_df.groupBy("k").agg(F.sum(F.col("id") * F.col("count")))
        for joined_df in (df.join(counts_df, "k"), skew_join(df, counts_df, "k"))
    )
    assert "skew=true" not in executed_plan(baseline_df)
    assert "skew=true" in executed_plan(skew_join_df)
    assert sorted(collect_tuples(skew_join_df)) == sorted(collect_tuples(baseline_df))


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="one type"):
        skew_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(10**6, True), (100, False)])
def test_lookup_is_broadcast_only_if_small(spark_at_scale, max_bytes, is_broadcast):
    df = make_skewed_df(spark_at_scale, 1000)
    joined_df = broadcast_lookup(df, df.groupBy("k").count(), "k", max_bytes)
    assert ("BroadcastHashJoin" in executed_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 1000


@pytest.mark.parametrize("keys", [[], ["k"]])
def test_running_aggregates_across_range_partitions(spark, keys):
    session = new_session(
        spark, LARGE_SCALE_SETTINGS | {"spark.sql.shuffle.partitions": "13"}
    )
    rng = random.Random(0)
    rows = [
        (rng.choice("hhhhhhabcz"), i, rng.choice([None, rng.randrange(-50, 50)]))
        for i in range(400)
    ]
    result = running.add_running_aggregates(
        session.createDataFrame(rows, "k string, i int, v int"),
        keys,
        [F.desc("i")],
        place=running.running_count(),
        so_far=running.running_sum("v"),
        lowest=running.running_min("v"),
        earlier=running.max_before("v"),
        overall=running.group_sum("v"),
        first_only=running.group_sum(F.when(F.col("i") == 0, 1)),
    )

    def agg(func, group):
        values = [v for _, _, v in group if v is not None]
        return func(values) if values else None

    expected = []
    for row in rows:
        group = [other for other in reversed(rows) if not keys or other[0] == row[0]]
        window = group[: group.index(row) + 1]
        aggregates = (
            agg(sum, window),
            agg(min, window),
            agg(max, window[:-1]),
            agg(sum, group),
        )
        expected.append(
            (*row, len(window), *aggregates, 1 if rows[0] in group else None)
        )
    assert sorted(collect_tuples(result)) == sorted(expected)


def test_running_aggregates_spread_skewed_group_across_tasks(spark_at_scale):
    result = running.add_running_aggregates(
        make_skewed_df(spark_at_scale), ["k"], ["id"], n=running.running_count()
    )
    assert max(partition_sizes(result.filter("n > 0"))) < 12_000


def test_groups_spanning_partitions_are_found_without_extra_scan(spark_at_scale):
    result = running.add_running_aggregates(
        make_skewed_df(spark_at_scale), ["k"], ["id"], n=running.running_count()
    )
    with track_rows_read(spark_at_scale) as read_counts:
        assert max(row.n for row in result.collect()) == 15_015
    assert sum(read_counts) == 2 * 30_000


def test_running_aggregates_reuse_range_partitions_for_filtered_rows(spark_at_scale):
    partitions = running.partition_by_range(
        make_skewed_df(spark_at_scale), ["k"], ["id"]
    )
    filtered_df = partitions.rows.filter("id < 1000 OR id >= 29000")
    with track_shuffled_rows(spark_at_scale) as shuffled_counts:
        result = running.add_running_aggregates(
            filtered_df, ["k"], ["id"], partitions, n=running.running_count()
        )
        rows = sorted(collect_tuples(result.select("id", "k", "n")))
    assert len(rows) == 2000 and sum(shuffled_counts) < 2100
    seen = Counter()
    for _, key, row_number in rows:
        seen[key] += 1
        assert row_number == seen[key]


def test_running_aggregates_handle_null_keys_duplicates_and_empty_input(spark_at_scale):
    rows = [(key, 0, i // 2) for key in ("", "a") for i in range(60)] + [
        (None, 0, 1)
    ] * 2
    df = spark_at_scale.createDataFrame(rows, "k string, j int, i int")

    def collect_running_counts(input_df):
        result = running.add_running_aggregates(
            input_df, ["k", "j"], ["i"], n=running.running_count()
        )
        return Counter(collect_tuples(result))

    expected = [(key, 0, i // 2, i + 1) for key in ("", "a") for i in range(60)]
    assert collect_running_counts(df) == Counter(
        [*expected, (None, 0, 1, 1), (None, 0, 1, 2)]
    )
    assert not collect_running_counts(df.filter("i < 0"))


def test_running_counts_survive_loss_of_all_shuffle_output(spark_at_scale):
    result = running.add_running_aggregates(
        make_skewed_df(spark_at_scale), [], ["id"], n=running.running_count()
    )
    spark_env = spark_at_scale.sparkContext._jsc.sc().env()
    for _ in range(2):
        assert {row.n - row.id for row in result.collect()} == {1}
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize("strictly_before", [False, True])
def test_as_of_join(spark_at_scale, strictly_before):
    rng = random.Random(1)
    rows = [(rng.choice("hhhab"), rng.randrange(-9, 9), i) for i in range(150)]
    history = [(rng.choice("hac"), rng.randrange(-9, 9), i) for i in range(150)]
    joined_df = running.as_of_join(
        spark_at_scale.createDataFrame(rows + rows[:5], "k string, t int, i int"),
        spark_at_scale.createDataFrame(history, "k string, t int, i int"),
        "k",
        "t",
        prefer=["i"],
        strictly_before=strictly_before,
    )

    def find_expected_match(key, time):
        candidates = [
            (-t, i) for k, t, i in history if k == key and t <= time - strictly_before
        ]
        return min(candidates)[1] if candidates else None

    expected = [(i, find_expected_match(key, time)) for key, time, i in rows + rows[:5]]
    assert Counter(collect_tuples(joined_df.select("i", "match.i"))) == Counter(
        expected
    )


def random_sets(seed):
    """Generate sets of varying sizes, with two members common to nearly all of them."""
    rng = random.Random(seed)
    sets = {f"s{n:02}": set(rng.sample(range(25), rng.randrange(8))) for n in range(40)}
    for members in sets.values():
        members.update(member for member in (98, 99) if rng.random() < 0.9)
    return sets


def make_membership_df(spark, sets):
    rows = [(name, member) for name, members in sets.items() for member in members]
    return spark.createDataFrame(rows, "name string, member int")


@pytest.mark.parametrize("min_shared", [1, 3, 4])
def test_find_overlapping_sets(spark, min_shared):
    sets = random_sets(min_shared)
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in itertools.combinations(sets, 2)
        if len(sets[a] & sets[b]) >= min_shared
    ]
    assert (
        sorted(
            collect_tuples(
                find_overlapping_sets(make_membership_df(spark, sets), min_shared)
            )
        )
        == expected
    )


def test_count_distinct_members(spark):
    sets, rng = random_sets(0), random.Random(0)
    owner_rows = [
        (owner, name)
        for owner in range(30)
        for name in rng.sample(list(sets), owner % 5)
    ]
    unions = defaultdict(set)
    for owner, name in owner_rows:
        unions[owner] |= sets[name]
    owners_df = spark.createDataFrame(owner_rows, "o int, s string")
    counts_df = count_distinct_members(owners_df, make_membership_df(spark, sets), "n")
    assert dict(collect_tuples(counts_df)) == {
        owner: len(union) for owner, union in unions.items() if union
    }


def test_candidate_pairs_are_unique_and_spread_across_partitions(spark_at_scale):
    df = spark_at_scale.range(200).selectExpr("0 AS k", "id", "200 AS size")
    pairs_df = generate_candidate_pairs(
        materialize(df), ["k"], "id", "size", tile_rows=20
    )
    expected = list(itertools.combinations(range(200), 2))
    assert sorted(collect_tuples(pairs_df.select("a.id", "b.id"))) == expected
    assert max(partition_sizes(pairs_df)) < 9_000


def test_prefilter_keeps_all_matching_keys_with_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("string(id DIV 2) AS a", "id % 2 AS b")
    keys_df = df.filter("a LIKE '%7' AND b = 1")
    filtered_df = sift(df, keys_df, ["a", "b"])
    assert keys_df.exceptAll(filtered_df).count() == 0
    assert filtered_df.count() < 10_010
    assert sift(df, keys_df.filter("false"), ["a", "b"]).count() == 0
