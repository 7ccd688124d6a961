"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

A dataset directory contains:

- ``shards/tokens-NNNNNN.rec``: one record per document, sorted by ``doc_id`` across all shards.
- ``index/``: Parquet, one row per record with its shard, byte offset, size and token count.
- ``manifest/``: Parquet, one row per shard with its totals. It is written last.

Each record is framed as follows, with all numbers little-endian::

    uint64 length | uint32 masked CRC of the length | payload | uint32 masked CRC of the payload

The checksum is zlib's CRC-32. The payload is an int64 ``doc_id``, a one-byte flag that is set if
the id is non-null, a byte holding the token id width (2 or 4), and then the token ids.
"""

import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyweir.llm.batches import (
    BATCH_BYTES,
    Batches,
    map_batches,
    split_batch,
    split_text_batches,
)
from tallyweir.llm.documents import text_or_empty
from tallyweir.llm.pieces import PieceCache, supports_piecewise_encoding
from tallyweir.session import shuffle_cleanup, shuffle_partitions
from tallyweir.storage.files import HadoopFileSystem, join_path

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_DOCUMENT = struct.Struct("<q?B")
_HEADER_BYTES = _LENGTH.size + _CHECKSUM.size
# The constant that record formats commonly add to a rotated CRC.
_MASK_DELTA = 0xA282EAD8
_INDEX_COLUMNS = ("doc_id", "shard", "offset", "n_bytes", "n_tokens", "start_in_shard")
_INDEX_SCHEMA = ", ".join(f"{name} long" for name in _INDEX_COLUMNS)


class CorruptRecord(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def masked_checksum(data: bytes) -> bytes:
    """Return a CRC that is rotated and offset to stay reliable on data with embedded CRCs."""
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def frame(payload: bytes) -> bytes:
    length = _LENGTH.pack(len(payload))
    return b"".join(
        (length, masked_checksum(length), payload, masked_checksum(payload))
    )


def unframe(record: bytes) -> bytes:
    """Validate one complete record and return its payload."""
    length = record[: _LENGTH.size]
    payload = record[_HEADER_BYTES : -_CHECKSUM.size]
    if record[_LENGTH.size : _HEADER_BYTES] != masked_checksum(length):
        raise CorruptRecord("The length does not match its checksum")
    if length != _LENGTH.pack(len(payload)):
        raise CorruptRecord("The record is not as long as it says")
    if record[-_CHECKSUM.size :] != masked_checksum(payload):
        raise CorruptRecord("The payload does not match its checksum")
    return payload


def write_records(
    documents: DataFrame, folder: str, definition: str, end_id: int
) -> None:
    """Encode each text with the tokenizer ``definition``, append ``end_id`` and write a dataset.

    ``folder`` must be new or empty, and an absolute path or a URI that all executors can access.
    Null or empty text produces only ``end_id``. Null ids sort first, rows with the same id are
    ordered by text hash, and empty input produces an empty index.

    The texts are range-partitioned in a single shuffle. Each shard is written to a temporary file
    and renamed on completion, so failed or duplicate task attempts are safe.
    """
    spark = documents.sparkSession
    fs = HadoopFileSystem(spark, folder)
    if fs.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    fs.make_folder(join_path(folder, "shards"))

    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    # The hash spreads a skewed id across partitions while keeping text out of the boundary sample.
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    sorted_df = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write_shard = partial(
        _write_shard, folder=folder, definition=definition, end_id=end_id
    )
    with shuffle_cleanup(spark):
        map_batches(sorted_df, write_shard, _INDEX_SCHEMA).write.parquet(
            join_path(folder, "index")
        )

    shards = (
        _read_stored_index(spark, folder)
        .groupBy("shard")
        .agg(F.count("*").alias("n_records"), F.sum("n_tokens").alias("n_tokens"))
    )
    first_token = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards.withColumn("first_token", first_token).write.parquet(
        join_path(folder, "manifest")
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's location and ``start``, the token count of all preceding records."""
    shards = spark.read.parquet(join_path(folder, "manifest")).select(
        "shard", "first_token"
    )
    # The manifest has only one row per write task, so it is safe to broadcast.
    index = _read_stored_index(spark, folder).join(F.broadcast(shards), "shard")
    start = (F.col("first_token") + F.col("start_in_shard")).alias("start")
    return index.select("doc_id", "shard", "offset", "n_bytes", "n_tokens", start)


def sort_by_file_order(index: DataFrame) -> DataFrame:
    """Sort the index for sequential reads."""
    return _range_partition_and_sort(index, F.col("start"))


def shuffle_index(index: DataFrame, seed: int) -> DataFrame:
    """Return the index in a random order determined by ``seed``, without moving any records."""
    return _range_partition_and_sort(index, F.xxhash64(F.lit(seed), "start"))


def _range_partition_and_sort(index: DataFrame, sort_key: Column) -> DataFrame:
    # Without an explicit count, Spark would size partitions by the index, not by the record data.
    n_partitions = shuffle_partitions(index.sparkSession)
    return index.repartitionByRange(n_partitions, sort_key).sortWithinPartitions(
        sort_key
    )


def read_records(index: DataFrame, folder: str, packed: bool = False) -> DataFrame:
    """Read and validate the records referenced by ``index``, preserving its row order.

    Returns ``doc_id``, ``start`` and ``ids``. ``ids`` is an array or, if ``packed``, a binary of
    little-endian uint32 values. A corrupt record fails the job with ``CorruptRecord``.
    """

    def read_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in split_batch(batch, batch["n_bytes"].to_numpy()):
                doc_ids, sequences = zip(*_fetch_records(folder, chunk.to_pylist()))
                if packed:
                    ids = pa.array(
                        [ids.astype("<u4").tobytes() for ids in sequences], pa.binary()
                    )
                else:
                    ids = pa.array([ids.astype(np.int32) for ids in sequences])
                doc_id = pa.array(doc_ids, pa.int64())
                yield pa.record_batch(
                    {"doc_id": doc_id, "start": chunk["start"], "ids": ids}
                )

    entries = index.select("shard", "offset", "n_bytes", "start")
    ids_type = "binary" if packed else "array<int>"
    return map_batches(
        entries, read_batches, f"doc_id long, start long, ids {ids_type}"
    )


def _read_stored_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(join_path(folder, "index"))


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path.

    Unlike Arrow, Hadoop leaves local URIs unescaped and uses the ``s3a`` scheme for S3.
    """
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", re.sub("^file:/+", "/", folder)))


def _shard_path(root: str, shard: int) -> str:
    return join_path(root, "shards", f"tokens-{shard:06d}.rec")


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> tuple[PieceCache, int]:
    """Return the encoder and its maximum token id, cached per Python worker across tasks."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    return PieceCache(encode, supports_piecewise_encoding(definition)), max(
        tokenizer.get_vocab().values()
    )


def _write_shard(
    batches: Batches, folder: str, definition: str, end_id: int
) -> Batches:
    """Write a partition's rows to its shard and yield their index entries."""
    chunks = split_text_batches(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    encoder, max_token_id = _load_encoder(definition)
    id_dtype = np.dtype("<u2" if max(max_token_id, end_id) < 2**16 else "<u4")
    end_id_bytes = np.array([end_id], id_dtype).tobytes()
    shard = TaskContext.get().partitionId()
    fs, root = _resolve_filesystem(folder)
    temp_path = join_path(root, "shards", f".attempt-{uuid.uuid4().hex}")

    byte_offset = token_offset = 0
    with fs.open_output_stream(temp_path, buffer_size=BATCH_BYTES) as stream:
        for chunk in chain([first_chunk], chunks):
            ids, id_offsets = encoder.encode(chunk["text"])
            sequences = np.split(ids.astype(id_dtype), id_offsets[1:-1])
            entries = []
            for doc_id, sequence in zip(
                chunk["doc_id"].to_pylist(), sequences, strict=True
            ):
                header = _DOCUMENT.pack(
                    doc_id or 0, doc_id is not None, id_dtype.itemsize
                )
                n_bytes = stream.write(
                    frame(header + sequence.tobytes() + end_id_bytes)
                )
                n_tokens = len(sequence) + 1
                entries.append(
                    (doc_id, shard, byte_offset, n_bytes, n_tokens, token_offset)
                )
                byte_offset, token_offset = (
                    byte_offset + n_bytes,
                    token_offset + n_tokens,
                )
            columns = [pa.array(column, pa.int64()) for column in zip(*entries)]
            yield pa.record_batch(columns, names=_INDEX_COLUMNS)
    fs.move(temp_path, _shard_path(root, shard))


def _fetch_records(
    folder: str, entries: list[dict]
) -> list[tuple[int | None, np.ndarray]]:
    """Read records, issuing one range read per run of contiguous records in a shard."""
    fs, root = _resolve_filesystem(folder)
    location = itemgetter("shard", "offset")
    records = {}
    for shard, shard_entries in groupby(
        sorted(entries, key=location), itemgetter("shard")
    ):
        with fs.open_input_file(_shard_path(root, shard)) as file:
            for run in _adjacent_runs(shard_entries):
                base_offset = run[0]["offset"]
                data = file.read_at(sum(entry["n_bytes"] for entry in run), base_offset)
                for entry in run:
                    pos = entry["offset"] - base_offset
                    records[location(entry)] = _parse_payload(
                        unframe(data[pos : pos + entry["n_bytes"]])
                    )
    return [records[location(entry)] for entry in entries]


def _adjacent_runs(entries: Iterator[dict]) -> list[list[dict]]:
    runs, prev_end = [], None
    for entry in entries:
        if entry["offset"] != prev_end:
            runs.append([])
        runs[-1].append(entry)
        prev_end = entry["offset"] + entry["n_bytes"]
    return runs


def _parse_payload(payload: bytes) -> tuple[int | None, np.ndarray]:
    doc_id, has_id, width = _DOCUMENT.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{width}", offset=_DOCUMENT.size
    )
