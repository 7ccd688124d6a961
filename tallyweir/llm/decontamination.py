"""Find benchmark text in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The k-gram with the minimum hash in each window of words is selected as a fingerprint, so two texts
that share a full window also share a fingerprint. Each fingerprint includes its surrounding words,
which lets a candidate match be extended and verified without shuffling or rereading the full text.

A fixed-size bitset built from the benchmark fingerprints filters out nearly all corpus fingerprints
before the join. It can produce false positives but never false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.batches import (
    ROW_FIELD,
    Batches,
    Words,
    map_batches,
    lengths_to_offsets,
    split_text_batches,
)
from tallyweir.llm.documents import (
    join_findings,
    keyed_documents,
    keyed_texts,
    text_or_empty,
)
from tallyweir.operators.joins import skew_join
from tallyweir.storage.scratch import materialize, save

# Words are split on every non-alphanumeric ASCII character.
_SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
# Each fingerprint is a k-gram of ``length`` words, starting at word position ``at`` in the text and
# at offset ``lead`` in ``context``.
_FINGERPRINTS_FIELD = "prints array<struct<hash long, length int, at long, lead int, context array<binary>>>"


@dataclass(frozen=True)
class Winnowing:
    """Settings for detecting any overlap of ``window`` consecutive words.

    ``gram`` is the k-gram length in words. Longer k-grams produce fewer chance matches; shorter ones
    produce fewer fingerprints. ``filter_bits`` is the bitset size and should allow at least ten bits
    per benchmark word.
    """

    window: int = 10
    gram: int = 7
    filter_bits: int = 2**26

    def __post_init__(self):
        if not 1 <= self.gram <= self.window:
            raise ValueError("gram must be from 1 to window")
        if self.filter_bits < 64 or self.filter_bits.bit_count() != 1:
            raise ValueError("filter_bits must be a power of two, at least 64")


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, settings: Winnowing = Winnowing()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, contaminated ``spans`` and matched ``item_ids`` for each row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores ASCII case and
    punctuation. Items shorter than the window must match in full, and items with no words never
    match. Spans are sorted, disjoint, zero-based word ranges with an exclusive ``end``. Benchmark
    rows with the same ID count as one item; items with a null ID produce spans but are omitted from
    ``item_ids``. Null text is treated as empty.
    """
    scanned_df, matches_df = _find_matches(documents, benchmark, settings)
    findings_df = matches_df.groupBy("row").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    positions = F.flatten(
        F.transform("spans", lambda span: F.sequence(span.start, span.end - 1))
    )
    findings_df = findings_df.withColumn(
        "places", F.sort_array(F.array_distinct(positions))
    )
    findings_df = findings_df.select(
        "row", _to_consecutive_ranges(F.col("places")).alias("spans"), "item_ids"
    )
    return skew_join(
        scanned_df.select("row", "n_words"), findings_df, "row", "left"
    ).select(
        "row.doc_id",
        "n_words",
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, settings: Winnowing = Winnowing()
) -> DataFrame:
    """Drop rows for which ``find_contamination`` reports a span, preserving all columns."""
    _, matches_df = _find_matches(documents, benchmark, settings)
    contaminated = save(matches_df.select("row").distinct())
    return join_findings(keyed_documents(documents), contaminated, "left_anti").select(
        "document.*"
    )


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, settings: Winnowing
) -> tuple[DataFrame, DataFrame]:
    """Return per-row word counts and the verified matches as (row, item_id, start, end)."""
    item_fingerprints_df = materialize(_item_fingerprints(benchmark, settings))
    scanned_df = materialize(
        _document_fingerprints(documents, item_fingerprints_df, settings)
    )
    doc_fingerprints_df = scanned_df.filter(F.size("prints") > 0).select(
        "row", F.inline("prints")
    )
    items_df = item_fingerprints_df.select(
        "hash", "length", "item_id", F.struct("lead", "context").alias("item")
    )
    return scanned_df, _extend(
        skew_join(doc_fingerprints_df, items_df, ["hash", "length"]), settings
    )


def _extend(candidates_df: DataFrame, settings: Winnowing) -> DataFrame:
    """Extend candidate matches word by word in both directions and filter by minimum length."""
    lead = F.col("lead")
    context = F.col("context")
    item = F.col("item")

    def count_consecutive_matches(offsets: range) -> Column:
        comparisons = (
            F.get(context, lead + i) == F.get(item.context, item.lead + i)
            for i in offsets
        )
        match_flags = [F.coalesce(is_equal, F.lit(False)) for is_equal in comparisons]
        return F.array_position(F.array(*match_flags, F.lit(False)), False) - 1

    n_left = count_consecutive_matches(range(-1, -settings.window, -1))
    n_right = count_consecutive_matches(range(settings.window))
    # A fingerprint's context is shorter than the window only if the entire item is.
    min_length = F.least(F.size(item.context), F.lit(settings.window))
    spans_df = candidates_df.withColumns(
        {"start": F.col("at") - n_left, "end": F.col("at") + n_right}
    )
    matches_df = spans_df.filter(F.col("end") - F.col("start") >= min_length)
    return matches_df.select("row", "item_id", "start", "end")


def _to_consecutive_ranges(positions: Column) -> Column:
    """Collapse sorted, distinct positions into half-open ranges of consecutive values."""
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end"))
    )


def winnow(words: Words, window: int, gram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of k-grams that have the minimum hash in any full window.

    All ties are kept, so the selection depends only on the words in the window.
    """
    hashes = words.gram_hashes(gram_size)
    shifts = range(min(window - gram_size + 1, len(hashes)))
    min_hashes = hashes.copy()
    for shift in shifts[1:]:
        np.minimum(min_hashes[:-shift], hashes[shift:], out=min_hashes[:-shift])
    is_full_window = words.remaining() >= window
    is_selected = np.zeros(len(hashes), bool)
    for shift in shifts:
        starts = slice(len(hashes) - shift)
        is_selected[shift:] |= is_full_window[starts] & (
            hashes[shift:] == min_hashes[starts]
        )
    positions = np.flatnonzero(is_selected)
    return positions, hashes[positions]


def _item_fingerprints(benchmark: DataFrame, settings: Winnowing) -> DataFrame:
    """Fingerprint each benchmark item, capping the window size at the item's length."""

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            words = Words.split(batch["text"], _SEPARATORS)
            window_per_word = np.repeat(
                np.minimum(words.counts, settings.window), words.counts
            )
            selections = []
            for window in np.unique(window_per_word).tolist():
                positions, hashes = winnow(words, window, min(settings.gram, window))
                uses_window = window_per_word[positions] == window
                selections.append((window, positions[uses_window], hashes[uses_window]))
            fingerprints = _with_context(words, selections, settings)
            yield pa.record_batch({"item_id": batch["item_id"], "prints": fingerprints})

    items_df = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    schema = f"item_id {dict(items_df.dtypes)['item_id']}, {_FINGERPRINTS_FIELD}"
    return map_batches(items_df, fingerprint_batches, schema).select(
        "item_id", F.inline("prints")
    )


def _document_fingerprints(
    documents: DataFrame, item_fingerprints_df: DataFrame, settings: Winnowing
) -> DataFrame:
    bitset, windows = _build_fingerprint_filter(item_fingerprints_df, settings)
    broadcast_bitset = documents.sparkSession.sparkContext.broadcast(bitset)

    def select_candidates(words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for window in windows:
            positions, hashes = winnow(words, window, min(settings.gram, window))
            slots = hashes.view(np.int64) & (settings.filter_bits - 1)
            is_set = (broadcast_bitset.value[slots >> 6] >> (slots & 63) & 1).astype(
                bool
            )
            yield window, positions[is_set], hashes[is_set]

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            words = Words.split(batch["text"], _SEPARATORS)
            fingerprints = _with_context(
                words, list(select_candidates(words)), settings
            )
            yield pa.record_batch(
                {"row": batch["row"], "n_words": words.counts, "prints": fingerprints}
            )

    return map_batches(
        keyed_texts(documents),
        fingerprint_batches,
        f"{ROW_FIELD}, n_words long, {_FINGERPRINTS_FIELD}",
    )


def _build_fingerprint_filter(
    item_fingerprints_df: DataFrame, settings: Winnowing
) -> tuple[np.ndarray, list[int]]:
    """Return the bitset of benchmark fingerprints and the window sizes used by the items."""
    slots_df = item_fingerprints_df.select(
        F.col("hash").bitwiseAND(settings.filter_bits - 1).alias("slot")
    )
    bitset_words = (
        slots_df.groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot & 63))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(settings.filter_bits // 64, np.int64)
    bitset[bitset_words["word"].to_numpy()] = bitset_words["bits"].to_numpy()
    windows = F.collect_set(F.least(F.size("context"), F.lit(settings.window)))
    return bitset, item_fingerprints_df.agg(windows).first()[0]


def _with_context(
    words: Words,
    selections: list[tuple[int, np.ndarray, np.ndarray]],
    settings: Winnowing,
) -> pa.ListArray:
    """Return each text's fingerprints, with context covering every window that can contain them.

    ``selections`` holds one (window size, positions, hashes) tuple per window size.
    """
    windows, positions, hashes = zip(
        (0, np.empty(0, np.int64), np.empty(0, np.uint64)), *selections
    )
    order = np.argsort(np.concatenate(positions), kind="stable")
    pos = np.concatenate(positions)[order]
    window = np.repeat(windows, list(map(len, positions)))[order]
    lengths = np.minimum(window, settings.gram)

    text_idx = np.searchsorted(words.first, pos, side="right") - 1
    starts = np.maximum(pos + lengths - window, words.first[text_idx])
    sizes = np.minimum(pos + window, words.first[text_idx + 1]) - starts
    offsets = lengths_to_offsets(sizes)
    context = words.values.take(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    )
    fields = {
        "hash": np.concatenate(hashes)[order].view(np.int64),
        "length": lengths.astype(np.int32),
        "at": pos - words.first[text_idx],
        "lead": (pos - starts).astype(np.int32),
        "context": pa.ListArray.from_arrays(offsets, context.cast(pa.binary())),
    }
    fingerprints = pa.record_batch(fields).to_struct_array()
    return pa.ListArray.from_arrays(np.searchsorted(pos, words.first), fingerprints)
