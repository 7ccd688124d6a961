import random
import re

import pytest

from tallyweir.llm.decontamination import (
    Winnowing,
    find_contamination,
    drop_contaminated,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMNS,
    collect_by_id,
    make_df,
    make_df_with_ids,
    make_text,
    words,
)
from tests.support import collect_tuples


def split(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text, items, window_size):
    """Return the word count, contaminated word positions and matching benchmark item IDs."""
    doc_words = split(text)
    positions = set()
    matched_ids = set()
    for item_id, item_words in enumerate(map(split, items)):
        n = min(window_size, len(item_words))
        ngrams = (
            {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)}
            if item_words
            else ()
        )
        for i in range(len(doc_words) - n + 1):
            if tuple(doc_words[i : i + n]) in ngrams:
                positions.update(range(i, i + n))
                matched_ids.add(item_id)
    return len(doc_words), sorted(positions), sorted(matched_ids)


@pytest.mark.parametrize(
    "settings",
    [Winnowing(), Winnowing(10, 3, filter_bits=64), Winnowing(6, 6), Winnowing(8, 1)],
)
def test_repetitive_texts_match_brute_force(spark_at_scale, settings):
    rng = random.Random(1)

    def random_text(count, vocabulary=("a", "B", "b,", "é")):
        return " ".join(rng.choices(vocabulary, k=count))

    items = [random_text(n) for n in (5, 6, 7, 8, 9, 10, 11, 30, 80, 200)] + [
        "a " * 12,
        *EDGE_CASE_TEXTS,
    ]
    texts = [random_text(rng.randrange(120)) for _ in range(60)] + [
        *items,
        "a " * 9,
        "a " * 300,
    ]
    rows_by_id = collect_by_id(
        find_contamination(
            make_df_with_ids(spark_at_scale, texts),
            make_df_with_ids(spark_at_scale, items, "benchmark"),
            settings,
        )
    )
    for doc_id, text in enumerate(texts):
        row = rows_by_id[doc_id]
        positions = [i for span in row.spans for i in range(span.start, span.end)]
        assert (row.n_words, positions, row.item_ids) == brute_force_contamination(
            text, items, settings.window
        )


def test_detects_all_full_window_overlaps_and_ignores_shorter_ones(spark):
    item_words = words(60, "item")
    filler = make_text(25, "filler")
    texts = [
        " ".join([filler, *item_words[i : i + n], filler])
        for n in (10, 9)
        for i in range(51)
    ]
    texts.append(f"{make_text(50_000, 1)} {'-'.join(item_words).upper()}")
    result_df = find_contamination(
        make_df_with_ids(spark, texts),
        make_df_with_ids(spark, [" ".join(item_words)], "benchmark"),
    )
    spans = [
        list(map(tuple, row.spans))
        for _, row in sorted(collect_by_id(result_df).items())
    ]
    assert spans == [[(25, 35)]] * 51 + [[]] * 51 + [[(50_000, 50_060)]]


def test_drops_only_contaminated_rows_when_ids_are_duplicate_or_null(spark):
    leaked_text = make_text(12, 1)
    other_leaked_text = make_text(12, 2)
    benchmark_df = make_df(
        spark,
        [(1, leaked_text), (1, leaked_text), (None, other_leaked_text)],
        "benchmark",
        CONFLICTING_COLUMNS,
    )
    rows = [
        (1, leaked_text),
        (1, "clean"),
        (1, "clean"),
        (None, other_leaked_text),
        (None, None),
    ]
    documents_df = make_df(spark, rows, extra=CONFLICTING_COLUMNS)
    clean_rows = collect_tuples(drop_contaminated(documents_df, benchmark_df))
    assert sorted(clean_rows, key=repr) == [
        (*row, *CONFLICTING_COLUMNS) for row in (rows[1], rows[2], rows[4])
    ]
    contaminated_df = find_contamination(documents_df, benchmark_df).filter(
        "size(spans) > 0"
    )
    assert {row.doc_id: row.item_ids for row in contaminated_df.collect()} == {
        1: [1],
        None: [],
    }
