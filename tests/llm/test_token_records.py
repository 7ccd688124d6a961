import struct
import zlib

import pytest
from tokenizers import Tokenizer

from tallyweir.llm import queries, token_records
from tallyweir.llm.pieces import read_tokenizer
from tallyweir.llm.token_records import (
    CorruptRecord,
    read_index,
    read_records,
    write_records,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_df, make_text

ROWS = [
    (40 - 7 * n, text)
    for n, text in enumerate([*EDGE_CASE_TEXTS, make_text(30_000, 1)])
]
ROWS += [(None, "no id"), (3, "twice"), (3, "twice")]


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(queries.BYTE_TOKENIZER)


def expected_records(definition, end_id):
    tokenizer = Tokenizer.from_str(definition)
    sorted_rows = sorted(ROWS, key=lambda row: (row[0] is not None, row[0] or 0))
    return [
        (doc_id, [*tokenizer.encode(text or "").ids, end_id])
        for doc_id, text in sorted_rows
    ]


def test_detects_corrupt_and_truncated_records():
    record = token_records.frame(b"payload")
    assert token_records.unframe(record) == b"payload"
    # Simulate corruption by flipping a bit in each byte and truncating at each offset.
    for offset in range(len(record)):
        for corrupted in (
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
            record[:offset],
        ):
            with pytest.raises(CorruptRecord):
                token_records.unframe(corrupted)


@pytest.mark.parametrize(("end_id", "id_code"), [(2, "H"), (70_000, "I")])
def test_shards_can_be_read_without_index(
    spark_at_scale, tmp_path, definition, end_id, id_code
):
    write_records(make_df(spark_at_scale, ROWS), str(tmp_path), definition, end_id)
    shards = sorted((tmp_path / "shards").iterdir())
    data = b"".join(shard.read_bytes() for shard in shards)
    records = []
    while data:
        end = 16 + struct.unpack_from("<Q", data)[0]
        payload, data = token_records.unframe(data[:end]), data[end:]
        doc_id, has_id = struct.unpack_from("<q?", payload)
        ids = [
            token_id for (token_id,) in struct.iter_unpack(f"<{id_code}", payload[10:])
        ]
        records.append((doc_id if has_id else None, ids))
    assert len(shards) > 1
    assert records == expected_records(definition, end_id)


def test_shuffled_reads_return_each_record_once(spark_at_scale, tmp_path, definition):
    write_records(make_df(spark_at_scale, ROWS), str(tmp_path), definition, 2)
    index = read_index(spark_at_scale, str(tmp_path))
    baseline_rows, same_seed_rows, other_seed_rows = (
        read_records(token_records.shuffle_index(index, seed), str(tmp_path)).collect()
        for seed in (1, 1, 2)
    )
    assert baseline_rows == same_seed_rows != other_seed_rows
    sorted_rows = sorted(other_seed_rows, key=lambda row: row.start)
    assert [(row.doc_id, row.ids) for row in sorted_rows] == expected_records(
        definition, 2
    )


def test_write_rejects_overwrite_and_read_fails_on_corruption(
    spark, tmp_path, definition
):
    documents = make_df(spark, [(1, "some text")])
    write_records(documents, str(tmp_path), definition, 2)
    with pytest.raises(FileExistsError):
        write_records(documents, str(tmp_path), definition, 2)
    (shard,) = (tmp_path / "shards").iterdir()
    # Simulate a corrupt shard.
    shard.write_bytes(shard.read_bytes()[:-6] + b"broken")
    with pytest.raises(Exception, match="CorruptRecord"):
        read_records(read_index(spark, str(tmp_path)), str(tmp_path)).collect()


def test_report_matches_reference_tokenizer(
    spark_at_scale, sample_root, sample_texts, definition
):
    tokenizer = Tokenizer.from_str(definition)
    start = 0
    report = collect_by_id(queries.token_record_files(spark_at_scale, sample_root))
    for doc_id, text in sorted(sample_texts.items()):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        assert report[doc_id][1:] == (start, len(ids), checksum)
        start += len(ids)
