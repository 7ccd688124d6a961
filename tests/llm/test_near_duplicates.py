import random
from itertools import combinations

import pytest

from tallyweir.llm import near_duplicates, queries
from tallyweir.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMNS,
    collect_by_id,
    replace_words,
    make_df,
    make_df_with_ids,
    make_text,
    words,
)
from tests.support import collect_tuples


def brute_force_components(texts, shingle_size):
    """Return (n_shingles, component_id) by document ID, using all-pairs Jaccard similarity."""
    shingles = {}
    for doc_id, text in texts.items():
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingles[doc_id] = {tuple(tokens[pos : pos + shingle_size]) for pos in starts}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(
        sorted(texts, key=lambda doc_id: len(shingles[doc_id])), 2
    ):
        if shingles[a] and 5 * len(shingles[a]) >= 4 * len(shingles[b]):
            overlap = len(shingles[a] & shingles[b])
            if 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap):
                merged = groups[a] | groups[b]
                groups.update(dict.fromkeys(merged, merged))
    return {doc_id: (len(shingles[doc_id]), min(groups[doc_id])) for doc_id in texts}


@pytest.mark.parametrize("length", [2, 5])
def test_clusters_near_threshold_match_brute_force(spark_at_scale, length, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_NODES_PER_TILE", 7)
    rng = random.Random(length)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one\tTWO ",
        "É",
        "é",
        make_text(30_000, 1),
    ]
    texts.append(replace_words(texts[-1], 300, 2))
    for cluster in range(6):
        members = [make_text(30 * length, f"family {cluster}")]
        for n in range(40):
            members.append(
                replace_words(rng.choice(members), rng.randint(1, 5), f"{cluster} {n}")
            )
        texts += members
    rng.shuffle(texts)

    groups = near_duplicate_groups(
        make_df_with_ids(spark_at_scale, texts), Similarity(length)
    )
    expected = brute_force_components(dict(enumerate(texts)), length)
    assert {
        doc_id: row[1:] for doc_id, row in collect_by_id(groups).items()
    } == expected
    assert 30 < len({component for _, component in expected.values()}) < 200


def test_transitive_matches_at_threshold_form_one_component(spark):
    tokens = words(400, 1)
    texts = [" ".join(tokens[pos : pos + 91]) for pos in [*range(0, 200, 10), 201]]
    groups = collect_by_id(
        near_duplicate_groups(make_df_with_ids(spark, texts), Similarity(2))
    )
    assert [groups[n].component_id for n in range(21)] == [0] * 20 + [20]


def test_large_group_needs_about_one_comparison_per_member(spark, monkeypatch):
    pair_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(pairs, *args, **kwargs):
        pair_counts.append(pairs.count)
        return original_confirm(pairs, *args, **kwargs)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    original = make_text(200, "original")
    texts = [replace_words(original, 2, n) for n in range(1000)] + [original] * 900
    # Borderline variants meet the threshold only against the original; distant ones match nothing.
    texts += [replace_words(original, 11, f"borderline {n}") for n in range(100)]
    texts += [replace_words(original, 18, f"distant {n}") for n in range(300)]
    groups = near_duplicate_groups(make_df_with_ids(spark, texts), Similarity(2))
    sizes = sorted(collect_tuples(groups.groupBy("component_id").count()))
    assert sizes == [(0, 2000), *((n, 1) for n in range(2000, 2300))]
    assert sum(pair_counts) < 2000


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = make_text(200, 1)
    other_text = make_text(200, 2)
    rows = [
        (5, text),
        (5, text),
        (7, replace_words(text, 1, 3)),
        (None, text),
        (7, other_text),
    ]
    rows += [(None, "alone"), (8, None), (9, None)]
    actual = collect_tuples(
        drop_near_duplicates(make_df(spark, rows, extra=CONFLICTING_COLUMNS))
    )
    expected = [(5, text), (7, other_text), (None, "alone"), (8, None), (9, None)]
    assert sorted(actual, key=repr) == sorted(
        ((*row, *CONFLICTING_COLUMNS) for row in expected), key=repr
    )


def test_rejects_config_that_could_miss_matches():
    assert Similarity(percent=100, coordinates=32).min_matches == 32
    with pytest.raises(ValueError, match="Too few coordinates"):
        Similarity(percent=10, coordinates=16)


def test_report_matches_brute_force(spark, sample_root, sample_texts):
    report = collect_by_id(queries.near_duplicate_groups(spark, sample_root))
    for doc_id, (n_shingles, component) in brute_force_components(
        sample_texts, 2
    ).items():
        assert report[doc_id][1:] == (n_shingles, component, doc_id == component)
