"""Cached tokenization that encodes each distinct piece of text only once.

Common BPE tokenizers never merge across the start of a whitespace run, or between a letter and
following sentence punctuation. Texts are split into pieces at these boundaries, and the token ids
of the pieces are concatenated in order.
"""

import json
import os
import string
from collections.abc import Callable, Iterable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyweir.llm.batches import (
    to_buffer_and_offsets,
    from_buffer_and_offsets,
    lengths_to_offsets,
)
from tallyweir.llm.documents import WHITE_SPACE

# Pre-tokenizer regex of the word-level vocabularies, exactly as it appears in their files.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PUNCTUATION = ".,;:!?"
_ID_BYTES = 4


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def supports_piecewise_encoding(definition: str) -> bool:
    """Return whether piecewise and whole-text encoding are known to give the same token ids."""
    spec = json.loads(definition)
    normalizers = _steps(spec["normalizer"], "normalizers")
    pre_tokenizers = _steps(spec["pre_tokenizer"], "pretokenizers")
    if any(step.get("add_prefix_space") for step in pre_tokenizers):
        return False
    for token in spec["added_tokens"]:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        if is_context_sensitive or set(token["content"]) & set(
            WHITE_SPACE + _PUNCTUATION
        ):
            return False

    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    safe_steps = ({"type": "NFC"}, {"type": "Lowercase"}, collapse_whitespace)
    match pre_tokenizers:
        case [{"type": "ByteLevel", "use_regex": True}]:
            return not normalizers
        case [{"pattern": {"Regex": pattern}, "invert": True}, {"type": "ByteLevel"}]:
            return pattern == _WORD_PATTERN and all(
                step in safe_steps for step in normalizers
            )
    return False


def _steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _is_one_of(data: bytes, byte_values: Iterable[int]) -> np.ndarray:
    byte_values = set(byte_values)
    return np.frombuffer(
        data.translate(bytes(b in byte_values for b in range(256))), bool
    )


def _piece_offsets(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    ends_non_space = _is_one_of(data, range(0x21, 0x7F)).copy()
    # Two-byte UTF-8 characters from U+00C0 upwards are never whitespace.
    ends_non_space[1:] |= _is_one_of(data, range(0xC3, 0xE0))[:-1]
    is_letter = _is_one_of(data, string.ascii_letters.encode())
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_non_space[:-1] & _is_one_of(data, WHITE_SPACE.encode())[1:]
    is_boundary[1:-1] |= is_letter[:-1] & _is_one_of(data, _PUNCTUATION.encode())[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class PieceCache:
    """Batch text encoder that caches token ids per piece, using about ``max_bytes`` of memory.

    If ``cut`` is false, texts are not split and each is treated as a single piece.
    """

    def __init__(
        self,
        encode: Callable[[str], Sequence[int]],
        cut: bool,
        max_bytes: int = 64 * 2**20,
    ):
        self._encode = encode
        self._cut = cut
        self._max_bytes = max_bytes
        self._pieces = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, text_offsets = to_buffer_and_offsets(texts)
        offsets = (
            _piece_offsets(data.to_pybytes(), text_offsets)
            if self._cut
            else text_offsets
        )
        pieces = from_buffer_and_offsets(data, offsets).dictionary_encode()
        ids, id_offsets = to_buffer_and_offsets(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        first_piece_indices = np.searchsorted(offsets, text_offsets)
        return (
            np.frombuffer(ids, np.int32),
            id_offsets[first_piece_indices] // _ID_BYTES,
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        # Probe the batch with the cached pieces so the hash table is built on the smaller side.
        batch_indices = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[batch_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        self._remember(pieces.take(misses))
        ids = self._ids.take(cache_indices)
        if self._pieces.nbytes + self._ids.nbytes > self._max_bytes:
            self._pieces, self._ids = pieces, ids
        return ids

    def _remember(self, pieces: pa.Array) -> None:
        encoded = [
            self._encode(piece.decode(errors="replace")) for piece in pieces.to_pylist()
        ]
        lengths = np.fromiter(map(len, encoded), np.int64)
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        self._pieces, self._ids = (
            pa.concat_arrays([self._pieces, pieces]),
            pa.concat_arrays(
                [
                    self._ids,
                    from_buffer_and_offsets(
                        ids, lengths_to_offsets(lengths * _ID_BYTES)
                    ),
                ]
            ),
        )
