import json
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyweir.llm import bpe, queries
from tallyweir.llm.pieces import PieceCache, supports_piecewise_encoding, read_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_df_with_ids, make_text

FRAGMENTS = [
    *" \n\t\r.,;:!?'-",
    *"astTé1Σİ漢😀\u00a0\u0301\u2003\u0085",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
    "".join
)


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def definition(request):
    return read_tokenizer(request.param)


def test_merges_by_rank_then_position_and_skips_stale_pairs():
    a, b, c, aa, bc, ab = range(6)
    merges = {(b, c): (0, bc), (a, b): (1, ab), (a, a): (2, aa)}
    assert bpe.merge_symbols([a, b, c], merges) == [a, bc]
    assert bpe.merge_symbols([a, a, a], merges) == [aa, a]
    assert bpe.merge_symbols([a, a, b], merges) == [a, ab]
    assert bpe.merge_symbols([], merges) == []


def test_encode_and_decode_match_reference_tokenizer(definition):
    reference = Tokenizer.from_str(definition)
    codec = bpe.BytePairEncoding(definition)
    assert supports_piecewise_encoding(definition)
    small_cache = PieceCache(codec.encode, cut=True, max_bytes=2000)

    @settings(max_examples=400, deadline=None)
    @given(st.lists(TEXTS, min_size=1, max_size=4))
    def assert_matches_reference(texts):
        ids, offsets = small_cache.encode(pa.array(texts))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected
        decoded = codec.decode(pa.ListArray.from_arrays(offsets, ids)).to_pylist()
        assert decoded == [
            reference.decode(ids, skip_special_tokens=False) for ids in expected
        ]

    assert_matches_reference()


def test_edge_case_and_long_texts_match_reference_tokenizer(spark, definition):
    texts = [*EDGE_CASE_TEXTS, make_text(40_000, 1), "ab" * 50_000]
    reference = Tokenizer.from_str(definition)
    encoded_df = bpe.encode(make_df_with_ids(spark, texts), definition)
    encoded = collect_by_id(encoded_df)
    decoded = collect_by_id(bpe.decode(encoded_df, definition))
    for doc_id, text in enumerate(texts):
        assert (
            encoded[doc_id].ids
            == reference.encode(text or "", add_special_tokens=False).ids
        )
        assert decoded[doc_id].decoded == reference.decode(
            encoded[doc_id].ids, skip_special_tokens=False
        )


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(1, None), (2, []), (3, [64, None, 10**6, -1, 65]), (4, [127])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    decoded = collect_by_id(
        bpe.decode(encoded_df, read_tokenizer(queries.BYTE_TOKENIZER))
    )
    assert [decoded[doc_id].decoded for doc_id in (1, 2, 3, 4)] == [
        "",
        "",
        "ab",
        "\ufffd",
    ]


def test_unsupported_tokenizers_fall_back_to_full_text_encoding_or_raise(spark):
    spec = json.loads(read_tokenizer(queries.BYTE_TOKENIZER))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    definition = json.dumps(spec)
    texts = ["one, two\nthree", "", "four"]
    assert not supports_piecewise_encoding(definition)
    encoded = collect_by_id(bpe.encode(make_df_with_ids(spark, texts), definition))
    reference = Tokenizer.from_str(definition)
    assert [encoded[doc_id].ids for doc_id in range(3)] == [
        reference.encode(text).ids for text in texts
    ]

    spec["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.encode(make_df_with_ids(spark, texts), json.dumps(spec))


def test_round_trip_report_matches_reference_tokenizer(
    spark, sample_root, sample_texts
):
    reference = Tokenizer.from_str(read_tokenizer(queries.WORD_TOKENIZER))
    report = collect_by_id(queries.bpe_round_trip(spark, sample_root))
    for doc_id, text in sample_texts.items():
        ids = reference.encode(text, add_special_tokens=False).ids
        hash_inputs = (
            " ".join(map(str, ids)),
            reference.decode(ids, skip_special_tokens=False),
        )
        assert report[doc_id][1:] == (
            len(ids),
            *(sha256(s.encode()).hexdigest() for s in hash_inputs),
        )
