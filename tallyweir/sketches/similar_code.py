"""Near-duplicate bytecode detection using MinHash locality-sensitive hashing (LSH)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions import fingerprint
from tallyweir.operators.aggregates import count_by_key
from tallyweir.operators.joins import skew_join
from tallyweir.operators.sets import generate_candidate_pairs
from tallyweir.sketches import minhash
from tallyweir.storage.scratch import materialize


def similar_bytecode(
    contracts: DataFrame,
    min_similarity: float = 0.75,
    shingle_size: int = 16,
    num_bands: int = 44,
    rows_per_band: int = 9,
) -> DataFrame:
    """Find pairs of distinct bytecodes, keyed by SHA-256, with high estimated Jaccard similarity.

    Bytecodes are deduplicated first, so each is hashed once. Pairs that share an LSH bucket are
    compared on their full MinHash signatures. With the defaults, the estimate has a standard error
    of about 0.02, and recall is 99% at similarity 0.8 and higher for more similar pairs.
    """
    bytecodes = (
        contracts.select("bytecode")
        .filter(F.length("bytecode") >= shingle_size)
        .distinct()
    )
    sketch = minhash.sketch("bytecode", shingle_size, num_bands, rows_per_band).alias(
        "sketch"
    )
    sketches = materialize(
        bytecodes.select(fingerprint("bytecode").alias("code"), sketch)
    )

    buckets = sketches.select(
        "code", F.posexplode("sketch.keys").alias("band", "bucket")
    )
    bucket_sizes = count_by_key(buckets, "bucket", "size").filter("size > 1")
    candidates = (
        skew_join(buckets, bucket_sizes, "bucket")
        .join(sketches, "code")
        .selectExpr(
            "code",
            "sketch.marks",
            "slice(sketch.keys, 1, band) AS earlier_keys",
            "bucket",
            "size",
        )
    )
    candidate_pairs = generate_candidate_pairs(candidates, ["bucket"], "code", "size")
    distinct_pairs = candidate_pairs.filter(
        ~F.arrays_overlap("a.earlier_keys", "b.earlier_keys")
    )
    return distinct_pairs.select(
        *(F.lower(F.hex(f"{side}.code")).alias(f"code_{side}") for side in "ab"),
        minhash.estimated_similarity("a.marks", "b.marks").alias("similarity"),
    ).filter(F.col("similarity") >= min_similarity)
