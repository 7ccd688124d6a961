"""Vectorized text processing on executors, in size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

import tallyweir
from tallyweir.storage.files import HadoopFileSystem, join_path
from tallyweir.storage.scratch import scratch_folder

Batches = Iterable[pa.RecordBatch]

BATCH_BYTES = 4 * 2**20
ROW_FIELD = "row struct<doc_id: long, text_hash: long>"

_ARCHIVE = "tallyweir-workers.zip"
_ship_lock = Lock()
# The multipliers of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after making this package importable on the executors."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def _ship_package(spark: SparkSession) -> None:
    """Make a source checkout importable on the executors, as ``--py-files`` does for an archive."""
    package_dir = Path(tallyweir.__file__).parent
    with _ship_lock:
        if not package_dir.is_dir() or any(
            f.endswith(_ARCHIVE) for f in spark.sparkContext.listFiles
        ):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        path = join_path(scratch_folder(spark, scoped=False), _ARCHIVE)
        HadoopFileSystem(spark, path).write(path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)


def split_batch(
    batch: pa.RecordBatch, row_bytes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices of at most ``BATCH_BYTES`` plus one row."""
    slice_ids = lengths_to_offsets(row_bytes)[:-1] // BATCH_BYTES
    _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
    return map(batch.slice, starts, lengths)


def split_text_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column, which must not contain nulls."""
    for batch in batches:
        yield from split_batch(batch, pc.binary_length(batch["text"]).to_numpy())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive items, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def to_buffer_and_offsets(strings: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes, and their offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_buffer_and_offsets(
    data: pa.Buffer | bytes | np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Build a binary array from a buffer and offsets; the inverse of ``to_buffer_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. The words of text ``t`` start at ``first[t]``."""

    values: pa.Array
    hashes: np.ndarray
    first: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: str) -> "Words":
        """Tokenize on the given ASCII separators and lowercase A-Z."""
        buffer, text_offsets = to_buffer_and_offsets(texts)
        data = buffer.to_pybytes()
        separator_bytes = separators.encode("ascii")
        is_word_byte = np.frombuffer(
            data.translate(bytes(b not in separator_bytes for b in range(256))), bool
        )
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1

        values = from_buffer_and_offsets(
            data.translate(bytes(range(256)).lower(), separator_bytes),
            lengths_to_offsets(ends - starts),
        )
        encoded = values.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return cls(
            values,
            hashes[encoded.indices.to_numpy()],
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.hashes))

    def gram_hashes(self, length: int) -> np.ndarray:
        """Hash the ``length``-word n-gram starting at each word, truncated where its text ends."""
        ngram_hashes = self.hashes.copy()
        shifted_hashes = self.hashes
        last_word_indices = self.first[1:][self.counts > 0] - 1
        for _ in range(length - 1):
            shifted_hashes = np.roll(shifted_hashes, -1)
            shifted_hashes[last_word_indices] = 0
            ngram_hashes *= _STEP
            ngram_hashes += shifted_hashes
        ngram_hashes ^= ngram_hashes >> np.uint64(31)
        ngram_hashes *= _MIX
        return ngram_hashes ^ (ngram_hashes >> np.uint64(29))
