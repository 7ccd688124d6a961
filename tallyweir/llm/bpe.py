"""Byte-pair encoding (BPE) and decoding with a trained vocabulary.

Neither operation requires a shuffle: each task processes its own partition. Only the vocabulary,
whose size is independent of the corpus, is sent to the executors.
"""

import json
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyweir.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    split_batch,
    split_text_batches,
)
from tallyweir.llm.documents import text_or_empty
from tallyweir.llm.pieces import PieceCache, supports_piecewise_encoding

# Maps a pair of adjacent token IDs to (merge rank, merged token ID).
Merges = dict[tuple[int, int], tuple[int, int]]

_TOMBSTONE = -1
_UNSUPPORTED_MODEL = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "fuse_unk",
)
_UNSUPPORTED_TOKEN = ("single_word", "lstrip", "rstrip", "normalized")


def encode(
    documents: DataFrame, definition: str, round_trip: bool = False
) -> DataFrame:
    """Tokenize each document and return its ``doc_id`` and token ``ids``.

    ``definition`` is the JSON of a BPE tokenizer. If ``round_trip`` is set, the result also includes
    the ``decoded`` text. No special tokens are added, and no truncation or padding is applied.
    Null or empty text produces an empty list of IDs.
    """
    BytePairEncoding.validate(json.loads(definition))

    def encode_batches(batches: Batches) -> Batches:
        codec, cache = _load_encoder(definition)
        for batch in split_text_batches(batches):
            ids, offsets = cache.encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "ids": pa.ListArray.from_arrays(offsets, ids),
            }
            if round_trip:
                columns["decoded"] = codec.decode(columns["ids"])
            yield pa.record_batch(columns)

    texts_df = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    decoded_field = ", decoded string" if round_trip else ""
    return map_batches(
        texts_df, encode_batches, f"doc_id long, ids array<int>{decoded_field}"
    )


def decode(encoded_df: DataFrame, definition: str) -> DataFrame:
    """Decode each row's token ``ids`` and return its ``doc_id`` and ``decoded`` text.

    Special tokens are included in the output. Null and unknown IDs are skipped, and a null list is
    treated as empty.
    """
    BytePairEncoding.validate(json.loads(definition))

    def decode_batches(batches: Batches) -> Batches:
        codec, _ = _load_encoder(definition)
        for batch in batches:
            for chunk in split_batch(
                batch, 4 * batch["ids"].value_lengths().to_numpy()
            ):
                decoded = codec.decode(chunk["ids"])
                yield pa.record_batch({"doc_id": chunk["doc_id"], "decoded": decoded})

    ids = F.coalesce("ids", F.array()).cast("array<int>").alias("ids")
    ids_df = encoded_df.select(F.col("doc_id").cast("long"), ids)
    return map_batches(ids_df, decode_batches, "doc_id long, decoded string")


def merge_symbols(symbols: list[int], merges: Merges) -> list[int]:
    """Apply merges by rank, leftmost first, in O(n log n) for a word of any length.

    Symbols are stored in a doubly linked list and candidate merges in a priority queue. A queue
    entry is skipped as stale if either symbol has changed since it was added.
    """
    get_merge = merges.get
    queue = [
        (merge, pos)
        for pos, merge in enumerate(map(get_merge, pairwise(symbols)))
        if merge
    ]
    heapify(queue)
    # A single sentinel terminates both ends of the list, since index -1 is the last element.
    symbols = [*symbols, _TOMBSTONE]
    prev_pos = list(range(-1, len(symbols) - 1))
    next_pos = list(range(1, len(symbols)))
    while queue:
        merge, pos = heappop(queue)
        removed_pos = next_pos[pos]
        if get_merge((symbols[pos], symbols[removed_pos])) is not merge:
            continue
        symbols[pos], symbols[removed_pos] = merge[1], _TOMBSTONE
        left, right = prev_pos[pos], next_pos[removed_pos]
        next_pos[pos], prev_pos[right] = right, pos
        if merge := get_merge((symbols[left], symbols[pos])):
            heappush(queue, (merge, left))
        if merge := get_merge((symbols[pos], symbols[right])):
            heappush(queue, (merge, pos))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


class BytePairEncoding:
    """BPE encoder and decoder built from a vocabulary and its merge rules.

    Text is split into words by the definition's normalizer and pre-tokenizer. Both run through the
    ``tokenizers`` library because their results depend on its Unicode tables.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.validate(spec)
        model = spec["model"]
        self._ids = ids = model["vocab"]
        self._suffix = model.get("end_of_word_suffix") or ""
        self._unknown = ids.get(model.get("unk_token"))
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)
        }

        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._at_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        preprocessor = Tokenizer.from_str(json.dumps(spec | empty_model))
        self._normalizer = preprocessor.normalizer
        self._splitter = preprocessor.pre_tokenizer

        self._spells_bytes = spec["decoder"] is not None
        tokens = {token_id: token for token, token_id in (ids | self._added).items()}
        to_bytes = _token_bytes if self._spells_bytes else str.encode
        bytes_by_id = [
            to_bytes(tokens[i]) if i in tokens else None for i in range(max(tokens) + 1)
        ]
        self._spellings = pa.array(bytes_by_id, pa.binary())

    @staticmethod
    def validate(spec: dict) -> None:
        """Raise ``ValueError`` for tokenizer options that would otherwise be silently ignored."""
        model = spec["model"]
        options = [
            name for name in (*_UNSUPPORTED_MODEL, "ignore_merges") if model.get(name)
        ]
        options += [
            name for name in _UNSUPPORTED_TOKEN for t in spec["added_tokens"] if t[name]
        ]
        options += {model["type"]} - {"BPE"}
        options += {spec["decoder"]["type"]} - {"ByteLevel"} if spec["decoder"] else ()
        if options:
            raise ValueError(f"Unsupported tokenizer options: {sorted(set(options))}")

    def encode(self, text: str) -> list[int]:
        ids = []
        for segment in self._at_added.split(text):
            if segment in self._added:
                ids.append(self._added[segment])
            else:
                for word in self._words(segment):
                    ids += merge_symbols(self._symbols(word), self._merges)
        return ids

    def _words(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._splitter is None:
            return [text] if text else []
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]

    def _symbols(self, word: str) -> list[int]:
        symbols = list(map(self._ids.get, (*word[:-1], word[-1] + self._suffix)))
        if None in symbols:
            replaced = (
                self._unknown if symbol is None else symbol for symbol in symbols
            )
            return [symbol for symbol in replaced if symbol is not None]
        return symbols

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode ID sequences by joining token bytes, space-separated if there is no decoder."""
        ids = sequences.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        offsets = lengths_to_offsets(sequences.value_lengths().to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        joined = pc.binary_join(token_lists, b"" if self._spells_bytes else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


@lru_cache(maxsize=1)
def _build_char_to_byte_map() -> dict[str, int]:
    """Map the characters of a byte-level vocabulary to their byte values.

    Visible Latin-1 characters represent themselves; other bytes use code points from U+0100 up.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }


def _token_bytes(token: str) -> bytes:
    byte_values = list(map(_build_char_to_byte_map().get, token))
    return token.encode() if None in byte_values else bytes(byte_values)


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> tuple[BytePairEncoding, PieceCache]:
    """Build the codec and its piece cache, which each Python worker reuses across tasks."""
    codec = BytePairEncoding(definition)
    return codec, PieceCache(codec.encode, supports_piecewise_encoding(definition))
