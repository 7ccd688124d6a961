"""Vectorised MinHash column functions over a string's shingles (fixed-length substrings)."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The odd integer nearest to 2^64 divided by the golden ratio; multiplying by it mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 4096


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def _hash_shingles(text: str, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all overlapping shingles in ``text``."""
    hashes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    width = 1
    while step := min(width, shingle_size - width):
        hashes = _mix_bits(_mix_bits(hashes[:-step]) + hashes[step:])
        width += step
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def sketch(
    text_col: str, shingle_size: int, num_bands: int, rows_per_band: int
) -> Column:
    """Compute a MinHash sketch: LSH ``keys`` (one per band) and an 8-bit signature, ``marks``.

    Two strings with Jaccard similarity s match on a given key with probability
    ``s ** rows_per_band``. Each string must contain at least one shingle.
    """
    rng = np.random.default_rng(0)
    multipliers = rng.integers(
        2**32, size=(num_bands * rows_per_band, 1), dtype=np.uint32
    ) | np.uint32(1)
    weights = rng.integers(2**64, size=(num_bands, rows_per_band), dtype=np.uint64)

    def compute_sketch(text: str) -> tuple[np.ndarray, np.ndarray]:
        shingle_hashes = _hash_shingles(text, shingle_size).astype(np.uint32)
        batch_offsets = range(0, len(shingle_hashes), _SHINGLE_BATCH_SIZE)
        minima = [
            (multipliers * shingle_hashes[i : i + _SHINGLE_BATCH_SIZE]).min(axis=1)
            for i in batch_offsets
        ]
        signature = np.min(minima, axis=0)
        band_keys = (signature.reshape(num_bands, rows_per_band) * weights).sum(axis=1)
        return band_keys.view(np.int64), signature.astype(np.int8)

    @F.pandas_udf("keys array<bigint>, marks array<tinyint>")
    def minhash_sketch(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(compute_sketch, texts), columns=["keys", "marks"])

    return minhash_sketch(text_col)


def estimated_similarity(signature_a: str, signature_b: str) -> Column:
    """Estimate Jaccard similarity from 8-bit signatures, correcting for the 1/256 collision rate."""
    match_count = F.size(
        F.array_remove(F.zip_with(signature_a, signature_b, lambda a, b: a == b), False)
    )
    return (256 * match_count / F.size(signature_a) - 1) / 255
