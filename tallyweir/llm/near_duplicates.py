"""Group near-duplicate documents using an inverted-index join on MinHash signature coordinates.

1. Documents with the same shingle set collapse into one node, so exact duplicates add no more work.
2. Each node is indexed by every (coordinate, value) pair of its signature. Two nodes are a
   candidate pair if they collide in at least ``min_matches`` of these posting lists.
3. Such a pair must share a list in both nodes' prefixes, their ``coordinates - min_matches + 1``
   shortest lists. Only those lists are merged. Long lists are skipped, and their collisions are
   counted from the signatures (the DivideSkip algorithm of Li, Lu and Lu, 2008).
4. Nodes similar to the most central node of a list are flagged ``is_kin``. They are paired with a
   centre instead of each other, so a near-duplicate cluster costs about one comparison per member.
5. Every candidate pair is verified against the full shingle sets.
6. Flagged nodes that share a list but remain unconnected are too similar for signatures to
   distinguish. They are reindexed by their rarest shingles and matched against a better centre. The
   rest are compared with every node they could link to, which is exact and produces few pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from itertools import accumulate
from math import comb
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.graph.components import connected_components
from tallyweir.llm.batches import (
    ROW_FIELD,
    Batches,
    Words,
    map_batches,
    split_text_batches,
)
from tallyweir.llm.documents import (
    WHITE_SPACE,
    join_findings,
    keyed_documents,
    keyed_texts,
)
from tallyweir.operators.joins import skew_join
from tallyweir.session import shuffle_cleanup
from tallyweir.storage.scratch import Saved, save

_NIBBLES_PER_LONG = 16
_NIBBLE_LOW_BIT_MASK = 0x1111111111111111
_SHINGLES_PER_STEP = 1024
_NODES_PER_TILE = 1024


@dataclass(frozen=True)
class Similarity:
    """Settings for linking documents whose word-shingle Jaccard similarity is at least ``percent``.

    ``miss_probability`` bounds the false negative rate for pairs exactly at the threshold; it is
    much lower for more similar pairs. More ``coordinates`` mean fewer candidates to verify, at the
    cost of more postings.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 96
    miss_probability: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )
        if self.coordinates % _NIBBLES_PER_LONG:
            raise ValueError(f"coordinates must be a multiple of {_NIBBLES_PER_LONG}")
        if not self.min_matches:
            raise ValueError(
                "Too few coordinates for this percent and miss_probability"
            )

    @property
    def min_matches(self) -> int:
        """The highest collision threshold satisfying ``miss_probability``, by the binomial CDF."""
        n, p = self.coordinates, self.percent / 100
        cdf = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_probability for probability in cdf)


def near_duplicate_groups(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's lowest id).

    A group is a connected component of the similarity graph. Text is split on whitespace, with A-Z
    lowercased. A text shorter than a shingle counts as one shingle. Null or blank texts have no
    shingles and are never linked. ``component_id`` is null only if every id in the group is null.
    """
    grouped = _assign_duplicate_groups(documents, similarity).rows
    return grouped.select(
        "row.doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, preserving all columns.

    If that row occurs more than once, only one copy is kept.
    """
    grouped = _assign_duplicate_groups(documents, similarity)
    row_counts = grouped.rows.groupBy("row", "leader").agg(F.count("*").alias("n_rows"))
    duplicates = row_counts.filter("row != leader OR n_rows > 1").selectExpr(
        "row", "row = leader AS stays"
    )
    duplicates = grouped.advance(duplicates)
    repeated_leaders = save(duplicates.rows.filter("stays").select("row"))

    keyed = keyed_documents(documents)
    deduplicated = join_findings(keyed, duplicates, "left_anti")
    if repeated_leaders.count:
        deduplicated = deduplicated.unionByName(
            join_findings(keyed, repeated_leaders, "left_semi").dropDuplicates(["row"])
        )
    return deduplicated.select("document.*")


def _assign_duplicate_groups(documents: DataFrame, similarity: Similarity) -> Saved:
    """Return each ``row`` with ``n_shingles`` and ``leader``, the key of its group's first row."""
    texts = keyed_texts(documents)
    with shuffle_cleanup(documents.sparkSession):
        sketches = save(_sketches(texts, similarity))
        nodes = save(_distinct_sets(sketches.rows))
        members = sketches.advance(sketches.rows.select("row", "n_shingles", "digest"))
        components = _label_components(nodes.rows, texts, similarity)

        shingle_sets = nodes.rows.select("node", "digest", "first")
        linked_sets = shingle_sets.join(components, "node")
        leaders = linked_sets.groupBy("label").agg(F.min("first").row.alias("leader"))
        shingle_sets = shingle_sets.join(
            skew_join(components, leaders, "label"), "node", "left"
        )
        shingle_sets = shingle_sets.selectExpr(
            "digest", "ifnull(leader, first.row) AS leader"
        )
        with_leaders = skew_join(members.rows, shingle_sets, "digest", "left")
        leader = F.coalesce("leader", "row").alias("leader")
        grouped = members.advance(with_leaders.select("row", "n_shingles", leader))
        nodes.discard()
        return grouped


def _label_components(
    nodes: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the connected component ``label`` of each ``node`` that has at least one edge.

    In intermediate postings, ``group`` is a node already known to be connected to ``node``.
    """
    postings = save(_signature_postings(nodes, similarity))
    centre_pairs = save(_pairs_with_centres(postings.rows, similarity))
    clustered_nodes = _distinct_endpoints(centre_pairs.rows).withColumn(
        "is_kin", F.lit(True)
    )
    postings = postings.advance(
        skew_join(postings.rows, clustered_nodes, "node", "left")
    )
    regrouped = postings.rows.withColumn("group", F.expr("if(is_kin, -1, node)"))
    cross_pairs = save(_pairs_across_groups(regrouped, similarity))

    paired_nodes = _distinct_endpoints(
        cross_pairs.rows.union(centre_pairs.rows.select("src", "dst"))
    )
    fetched = _fetch_texts(nodes.join(paired_nodes, "node"), texts)
    edges = [_confirm(centre_pairs, fetched.rows, similarity, where="is_candidate")]
    unresolved = _filter_cross_group_postings(
        _merge_into_centre_groups(postings.rows.filter("is_kin"), edges[0].rows),
        similarity,
    )
    postings = postings.advance(
        unresolved.select("node", "group", "profile").distinct()
    )
    if postings.count:
        postings = postings.advance(
            _shingle_postings(postings.rows, fetched.rows, similarity)
        )
        centre_pairs = save(_pairs_with_centres(postings.rows, similarity))
        edges.append(
            _confirm(centre_pairs, fetched.rows, similarity, where="is_candidate")
        )
        postings = postings.advance(
            _merge_into_centre_groups(postings.rows, edges[1].rows)
        )
        cross_pairs = cross_pairs.advance(
            cross_pairs.rows.union(_pairs_across_groups(postings.rows, similarity))
        )
    edges.append(_confirm(cross_pairs, fetched.rows, similarity))

    all_edges = reduce(
        DataFrame.union, (table.rows.select("src", "dst") for table in edges)
    )
    components = connected_components(all_edges)
    for table in (postings, fetched, *edges):
        table.discard()
    return components


def _shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Yield the distinct 64-bit shingle hashes of each text, in ascending order."""
    words = Words.split(texts, WHITE_SPACE)
    ngram_hashes = words.gram_hashes(length)
    for offset, count in zip(
        words.first, np.maximum(words.counts - length + 1, words.counts > 0)
    ):
        hashes = np.sort(ngram_hashes[offset : offset + count])
        yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute the size, ``digest`` and MinHash ``signature`` of each row's shingle set."""
    rng = np.random.default_rng(0)
    # An odd multiplier permutes the 64-bit hashes.
    permutations = (
        rng.integers(2**64, size=(similarity.coordinates, 1), dtype=np.uint64) | 1
    )

    def compute_sketch(shingles: np.ndarray) -> tuple[int, bytes, np.ndarray]:
        signature = np.full(similarity.coordinates, 2**64 - 1, np.uint64)
        for offset in range(0, len(shingles), _SHINGLES_PER_STEP):
            permuted = permutations * shingles[offset : offset + _SHINGLES_PER_STEP]
            np.minimum(signature, permuted.min(axis=1), out=signature)
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles.tobytes()),
            signature.view(np.int64),
        )

    def sketch_batches(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            sketches = map(
                compute_sketch, _shingle_sets(batch["text"], similarity.shingle_words)
            )
            columns = [batch["row"], *map(pa.array, zip(*sketches))]
            yield pa.record_batch(
                columns, names=["row", "n_shingles", "digest", "signature"]
            )

    schema = f"{ROW_FIELD}, n_shingles long, digest binary, signature array<long>"
    return map_batches(texts, sketch_batches, schema)


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    """Return a ``node`` id and the ``first`` row for each distinct non-empty shingle set."""
    nulls_last = F.struct(F.isnull("row.doc_id").alias("has_no_id"), "row")
    return (
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min(nulls_last).alias("first"), F.first("signature").alias("signature"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _apply_prefix_filter(
    postings: DataFrame, nodes: DataFrame, min_overlap: Column
) -> DataFrame:
    """Keep the (node, list) postings that could be a pair's first of ``min_overlap`` collisions.

    All nodes sort their posting lists in the same order, shortest first. ``remaining`` counts a
    node's lists from the current one onward and must be at least ``min_overlap``. ``centrality`` is
    higher for nodes with longer lists. The result includes the columns of ``nodes``.
    """
    list_lengths = (
        postings.groupBy("list").agg(F.count("*").alias("length")).filter("length > 1")
    )
    shared_lists = (
        skew_join(postings, list_lengths, "list")
        # A node's postings are spread across partitions, so map-side aggregation would not help.
        .repartition("node")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("length", "list"))).list.alias(
                "lists"
            ),
            F.sum(F.log("length")).cast("float").alias("centrality"),
        )
        .withColumn("n_lists", F.size("lists"))
        .join(nodes, "node")
    )
    prefix_length = F.greatest(F.col("n_lists") - min_overlap + 1, F.lit(0)).cast("int")
    prefix = F.posexplode(F.slice("lists", 1, prefix_length)).alias("place", "list")
    entries = shared_lists.select(*nodes.columns, "centrality", "n_lists", prefix)
    return entries.selectExpr(
        *nodes.columns, "centrality", "list", "n_lists - place AS remaining"
    )


def _signature_postings(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Index each node by the (coordinate, value) pairs in its prefix.

    Each posting carries the node's ``profile``: its shingle count and the low nibble (four bits) of
    each coordinate. Equal values have equal nibbles, so comparing nibbles never misses a collision.
    ``reach`` is an upper bound on the shingle overlap with a node first encountered in this list.
    """

    def pack_nibbles(offset: int) -> Column:
        values = F.slice("signature", offset + 1, _NIBBLES_PER_LONG)
        zero = F.lit(0).cast("long")
        return F.aggregate(
            values, zero, lambda acc, x: F.shiftleft(acc, 4).bitwiseOR(x.bitwiseAND(15))
        )

    packed = [
        pack_nibbles(offset).alias(name)
        for offset, name in _nibble_fields(similarity).items()
    ]
    profiles = nodes.select("node", F.struct("n_shingles", *packed).alias("profile"))
    coordinates = nodes.select(
        "node", F.posexplode("signature").alias("coordinate", "value")
    )
    postings = coordinates.select(
        "node", F.xxhash64("coordinate", "value").alias("list")
    )
    prefixes = _apply_prefix_filter(postings, profiles, F.lit(similarity.min_matches))
    return prefixes.drop("remaining").selectExpr(
        "*", "profile.n_shingles reach", "node AS group"
    )


def _shingle_postings(
    nodes: DataFrame, fetched: DataFrame, similarity: Similarity
) -> DataFrame:
    """Index each node by its rarest shingles. Near duplicates share at least one of them."""

    def hash_shingles(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            shingle_sets = _shingle_sets(batch["text"], similarity.shingle_words)
            list_keys = pa.array([shingles.view(np.int64) for shingles in shingle_sets])
            yield pa.record_batch({"node": batch["node"], "lists": list_keys})

    shingle_sets = map_batches(
        fetched.join(nodes, "node", "semi"),
        hash_shingles,
        "node long, lists array<long>",
    )
    postings = shingle_sets.select("node", F.explode("lists").alias("list"))
    min_overlap = F.ceil(F.col("profile.n_shingles") * similarity.percent / 100)
    prefixes = _apply_prefix_filter(postings, nodes, min_overlap).withColumnRenamed(
        "remaining", "reach"
    )
    # Normalise as in cosine similarity, so extra rare shingles do not increase a node's centrality.
    return prefixes.withColumn(
        "centrality", F.col("centrality") / F.sqrt("profile.n_shingles")
    )


def _nibble_fields(similarity: Similarity) -> dict[int, str]:
    return {
        offset: f"marks_{offset}"
        for offset in range(0, similarity.coordinates, _NIBBLES_PER_LONG)
    }


def _count_collisions(similarity: Similarity) -> Column:
    """Count the matching nibbles between ``profile`` and ``other.profile``."""

    def count_mismatches(field: str) -> Column:
        bits = F.col("profile")[field].bitwiseXOR(F.col("other.profile")[field])
        for shift in (1, 2):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        return F.bit_count(bits.bitwiseAND(_NIBBLE_LOW_BIT_MASK))

    return similarity.coordinates - reduce(
        add, map(count_mismatches, _nibble_fields(similarity).values())
    )


def _meets_jaccard_threshold(
    overlap: Column, other_size: Column, similarity: Similarity
) -> Column:
    """Check whether a node's ``overlap`` with a set of ``other_size`` meets the threshold."""
    total_size = F.col("profile.n_shingles") + other_size
    return (100 + similarity.percent) * overlap.cast(
        "long"
    ) >= similarity.percent * total_size


def _is_candidate(similarity: Similarity) -> Column:
    max_overlap = F.least("reach", "other.reach")
    other_size = F.col("other.profile.n_shingles")
    return _meets_jaccard_threshold(max_overlap, other_size, similarity) & (
        _count_collisions(similarity) >= similarity.min_matches
    )


def _pairs_with_centres(postings: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each node (``src``) with the highest-centrality similar centre of its lists, if any.

    A centre counts as similar with at least half of ``min_matches`` collisions. Centres that
    qualify as candidates take priority, and centres in the node's own group are excluded.
    """
    centre = F.max(F.struct("centrality", "node", "group", "reach", "profile"))
    centres = postings.groupBy("list").agg(
        centre.alias("other"), F.count("*").alias("length")
    )
    is_candidate = _is_candidate(similarity).alias("is_candidate")
    ranking_key = F.struct(
        is_candidate, "other.centrality", "other.node", "other.group"
    )
    return (
        skew_join(postings, centres.filter("length > 1"), "list")
        .filter("group != other.group")
        .filter(2 * _count_collisions(similarity) >= similarity.min_matches)
        .groupBy(F.col("node").alias("src"))
        .agg(F.max(ranking_key).alias("best"))
        .selectExpr(
            "src", "best.node AS dst", "best.group AS dst_group", "best.is_candidate"
        )
    )


def _merge_into_centre_groups(
    postings: DataFrame, centre_edges: DataFrame
) -> DataFrame:
    """Reassign each node that is linked to a centre to that centre's group."""
    joined = skew_join(
        postings, centre_edges.selectExpr("src node", "dst_group"), "node", "left"
    )
    return joined.withColumn("group", F.coalesce("dst_group", "group")).drop(
        "dst_group"
    )


def _filter_cross_group_postings(
    postings: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep postings that could connect two groups, adding the ``largest`` group of their list."""
    multi_group_lists = (
        postings.groupBy("list", "group")
        .agg(
            F.count("*").alias("length"), F.min("profile.n_shingles").alias("smallest")
        )
        .groupBy("list")
        .agg(
            F.max(F.struct("length", "group")).group.alias("largest"),
            F.min("smallest").alias("smallest"),
            F.sum("length").alias("length"),
            F.count("*").alias("n_groups"),
        )
        .filter("n_groups > 1")
    )
    entries = skew_join(postings, multi_group_lists, "list")
    return entries.filter(
        _meets_jaccard_threshold(F.col("reach"), F.col("smallest"), similarity)
    )


def _pairs_across_groups(postings: DataFrame, similarity: Similarity) -> DataFrame:
    """Generate candidate pairs between different groups within each posting list.

    Nodes outside the list's largest group are compared with the nodes of every other group. Long
    lists are hash-partitioned into tiles to spread the work across tasks.
    """
    entries = _filter_cross_group_postings(postings, similarity)
    n_tiles = F.ceil(F.col("length") / _NODES_PER_TILE)
    tiled = entries.withColumn("tile", F.pmod(F.xxhash64("node"), n_tiles))
    replicated = entries.filter("group != largest").select(
        "list",
        F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("tile"),
        F.struct("node", "group", "reach", "profile").alias("other"),
    )
    return (
        skew_join(tiled, replicated, ["list", "tile"])
        .filter("group != other.group AND (group = largest OR node < other.node)")
        .filter(_is_candidate(similarity))
        .selectExpr(
            "least(node, other.node) AS src", "greatest(node, other.node) AS dst"
        )
        .distinct()
    )


def _distinct_endpoints(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("explode(array(src, dst)) AS node").distinct()


def _fetch_texts(nodes: DataFrame, texts: DataFrame) -> Saved:
    """Fetch one ``text`` for each of the given nodes."""
    node_keys = save(nodes.select("node", "first.row"))
    is_first = F.row_number().over(Window.partitionBy("node").orderBy("node")) == 1
    fetched = (
        join_findings(texts, node_keys).withColumn("once", is_first).filter("once")
    )
    return node_keys.advance(fetched.select("node", F.col("text").cast("binary")))


def _confirm(
    pairs: Saved, fetched: DataFrame, similarity: Similarity, where="true"
) -> Saved:
    """Replace ``pairs`` with those that satisfy ``where`` and pass the exact Jaccard check."""
    with_texts = pairs.rows.filter(where)
    for endpoint in ("src", "dst"):
        with_texts = skew_join(
            with_texts, fetched.toDF(endpoint, f"{endpoint}_text"), endpoint
        )
    with_texts = with_texts.select(*pairs.rows.columns, "src_text", "dst_text")
    filter_pairs = partial(_similar_pairs, similarity=similarity)
    return pairs.advance(
        map_batches(with_texts, filter_pairs, pairs.rows.schema.toDDL())
    )


def _similar_pairs(batches: Batches, similarity: Similarity) -> Batches:
    @lru_cache(maxsize=4)
    def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(similarity.shingle_words)))
        ) or {tuple(words)}

    def are_similar(src_text: pa.Scalar, dst_text: pa.Scalar) -> bool:
        src_shingles = get_shingles(src_text.as_py())
        dst_shingles = get_shingles(dst_text.as_py())
        overlap = len(src_shingles & dst_shingles)
        return 100 * overlap >= similarity.percent * (
            len(src_shingles) + len(dst_shingles) - overlap
        )

    for batch in batches:
        mask = list(map(are_similar, batch["src_text"], batch["dst_text"]))
        yield batch.drop_columns(["src_text", "dst_text"]).filter(
            pa.array(mask, pa.bool_())
        )
