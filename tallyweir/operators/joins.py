"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.storage.scratch import save

_ROUTE = "_route"
MAX_BROADCAST_BYTES = 32 * 2**20
_BLOOM_WORD_BITS = 21


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution can split the left side's hot keys across tasks.

    Spark does not split a hot key when the join shares its partitioning with an upstream or
    downstream aggregation. Adding a hash of the key to the join keys forces separate shuffles.
    Spark still broadcasts a small side as usual.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    _require_matching_key_types(left, right, join_keys)
    key_hash = F.xxhash64(*join_keys)
    left = left.withColumn(_ROUTE, key_hash)
    right = right.withColumn(_ROUTE, key_hash)
    return left.join(right, [*join_keys, _ROUTE], how).drop(_ROUTE)


def sift(rows: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Prefilter ``rows`` with a Bloom filter built from ``keys_df``, without shuffling ``rows``.

    A downstream join then shuffles little more than the matching rows. The filter sets three bits
    in one word per key. Only non-zero words are broadcast, at most about two million for any number
    of keys. It has no false negatives, and a false positive rate of about 1% at ten million keys.
    """
    return split_by_bloom_filter(rows, keys_df, on)[0]


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches in ``keys_df`` and definite misses. See ``sift``."""
    _require_matching_key_types(rows, keys_df, on)
    key_hash = F.xxhash64(*on)
    word_index = F.shiftrightunsigned(key_hash, 64 - _BLOOM_WORD_BITS)
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit_1, bit_2, bit_3 = (
        F.call_function("shiftleft", F.expr("1L"), pos) for pos in bit_positions
    )
    mask = bit_1.bitwiseOR(bit_2).bitwiseOR(bit_3)

    bloom = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    may_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    bloom = F.broadcast(bloom)
    return rows.join(bloom, may_match, "left_semi"), rows.join(
        bloom, may_match, "left_anti"
    )


def _require_matching_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"The join keys {mismatched} would hash differently; give them one type"
        )


def join_totals_to_listings(
    totals: DataFrame, lookup: DataFrame, key: str
) -> DataFrame:
    """Inner-join the aggregate of a large table to a lookup table covering a subset of its keys.

    Pre-aggregating leaves few rows per key, even for hot keys. The semi-join does not affect the
    result: when the lookup is small enough to broadcast, Catalyst pushes the semi-join below the
    aggregate, so unmatched keys are never shuffled.
    """
    # dropna removes no keys. It prevents column pruning, so both joins share one lookup scan.
    keys_df = lookup.dropna(how="all").select(key)
    return totals.join(keys_df, key, "left_semi").join(lookup, key)


def measured_join(
    rows: DataFrame,
    other: DataFrame,
    on: str | list[str],
    other_bytes: int,
    max_bytes: int = MAX_BROADCAST_BYTES,
    how: str = "inner",
) -> DataFrame:
    """Broadcast-join ``other`` if its known size is within ``max_bytes``, else use ``skew_join``.

    Spark's size estimate ignores filters, so it would shuffle ``rows`` even when ``other`` is tiny.
    """
    if other_bytes <= max_bytes:
        return rows.join(F.broadcast(other), on, how)
    return skew_join(rows, other, on, how)


def broadcast_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner-join a lookup table, measuring its size first and broadcasting it only if small."""
    saved = save(lookup, size=F.sum(F.octet_length(F.to_json(F.struct("*")))))
    return measured_join(rows, saved.rows, on, saved.figures["size"] or 0, max_bytes)
