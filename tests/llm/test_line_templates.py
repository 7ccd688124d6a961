import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from functools import cache

from tallyweir.llm import queries
from tallyweir.llm.line_templates import (
    recurring_templates,
    remove_recurring_lines,
    strip_recurring_lines,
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


def brute_force_dropped_lines(texts):
    """Return dropped line numbers by document ID, using the default tree without leaf pruning."""

    def mask_numeric_tokens(tokens):
        return tuple(
            b"<*>" if re.search(b"[0-9]", token) else token for token in tokens
        )

    def normalize_line(line):
        tokens = tuple(line.encode().split())
        return (
            tokens
            if all(re.search(b"[0-9]", token) for token in tokens)
            else mask_numeric_tokens(tokens)
        )

    def leaf_key(tokens):
        return len(tokens), mask_numeric_tokens(tokens[:3])

    def get_literals(tokens):
        return [
            (leaf_key(tokens), *field)
            for field in enumerate(tokens)
            if field[1] != b"<*>"
        ]

    def rank_key(tokens):
        return (
            -sum(support[f] for f in get_literals(tokens)),
            hashlib.md5(b" ".join(tokens)).digest(),
        )

    def is_similar(left, right):
        matches = sum(a == b for a, b in zip(left, right))
        prefix_len = min(len(left), 3) if re.search(b"[0-9]", left[0]) else 0
        min_matches = prefix_len + math.ceil((len(left) - prefix_len) * 60 / 100)
        return matches >= min_matches and len(left) - matches < min(
            len(get_literals(left)), len(get_literals(right))
        )

    @cache
    def find_template(tokens):
        return min(
            (
                p
                for p in leaves[leaf_key(tokens)]
                if p == tokens or is_similar(p, tokens)
            ),
            key=rank_key,
        )

    first_ids = {text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)}
    patterns_by_text = {
        text: [normalize_line(line) for line in (text or "").split("\n")]
        for text in first_ids
    }
    support = Counter(
        f
        for patterns in patterns_by_text.values()
        for tokens in set(patterns)
        for f in get_literals(tokens)
    )
    leaves = defaultdict(set)
    ids_by_template = defaultdict(set)
    for patterns in patterns_by_text.values():
        for tokens in patterns:
            leaves[leaf_key(tokens)].add(tokens)
    for text, patterns in patterns_by_text.items():
        for tokens in filter(None, patterns):
            ids_by_template[find_template(tokens)].add(first_ids[text])

    def should_drop(tokens, text):
        ids = ids_by_template[find_template(tokens)] if tokens else ()
        return len(ids) >= (2 if len(tokens) > 50 else 5) and first_ids[text] != min(
            ids
        )

    duplicate_lines = find_duplicate_passages(first_ids)
    return {
        i: [
            n
            for n, p in enumerate(patterns_by_text[t])
            if should_drop(p, t) or n in duplicate_lines[t]
        ]
        for i, t in texts.items()
    }


def find_duplicate_passages(first_ids):
    """Map each text to the line numbers of passages that also occur in an earlier text.

    A passage is a run of short lines totaling more than 50 words.
    """
    first_text_by_hash = {}
    duplicate_lines = defaultdict(set)
    for text in sorted(first_ids, key=first_ids.get):
        line_tokens = [
            tuple(line.encode().split()) for line in (text or "").split("\n")
        ]
        nonblank_lines = [n for n, tokens in enumerate(line_tokens) if tokens]
        for start in range(len(nonblank_lines)):
            passage_hash, word_count = 0, 0
            for end, n in enumerate(nonblank_lines[start:], start + 1):
                if len(line_tokens[n]) > 50:
                    break
                passage_hash = hash((passage_hash, line_tokens[n]))
                word_count = word_count + len(line_tokens[n])
                if (
                    word_count > 50
                    and first_text_by_hash.setdefault(passage_hash, text) != text
                ):
                    duplicate_lines[text].update(nonblank_lines[start:end])
    return duplicate_lines


def make_page_lines(n):
    author, topic = words(2, f"fields {n}")
    return [
        f"Page {n} of 12, printed 2021-03-{n:02}",
        make_text(40, n),
        "",
        f"This post was written by {author} and is filed under {topic} in the archive",
    ]


def test_variable_fields_become_wildcards(spark):
    documents = make_df_with_ids(
        spark, ["\n".join(make_page_lines(n)) for n in range(6)]
    )
    assert sorted(collect_tuples(recurring_templates(documents))) == [
        ("Page <*> of <*> printed <*>", 6, 0),
        ("This post was written by <*> and is filed under <*> in the archive", 6, 0),
    ]
    cleaned = collect_by_id(remove_recurring_lines(documents, keep_first=False))
    assert [cleaned[n][1:] for n in range(6)] == [
        (make_text(40, n) + "\n", [0, 3]) for n in range(6)
    ]


def test_keeps_duplicate_documents_internal_repeats_and_shared_prefixes(spark_at_scale):
    texts = [f"It was the {make_text(6, n)}" for n in range(20)]
    texts += [make_text(20, "copied")] * 9 + ["said again\n" * 9] + EDGE_CASE_TEXTS
    texts += [f"only in four texts\n{make_text(5, n)}" for n in range(4)]
    cleaned = collect_by_id(
        remove_recurring_lines(make_df_with_ids(spark_at_scale, texts))
    )
    assert [cleaned[n][1:] for n in range(len(texts))] == [(text, []) for text in texts]


def test_keeps_first_occurrence_and_drops_emptied_documents(spark):
    footer = "Subscribe to our newsletter"
    long_text = "\n".join(make_text(9, n) for n in range(3000))
    bodies = [
        (None, "no id"),
        (4, "first"),
        (5, "same"),
        (5, "same"),
        (5, "other"),
        (6, long_text),
    ]
    rows = [(doc_id, f"{body}\n {footer}\r") for doc_id, body in bodies] + [
        (7, footer),
        (8, None),
    ]
    actual = collect_tuples(
        strip_recurring_lines(make_df(spark, rows, extra=CONFLICTING_COLUMNS))
    )
    expected = [bodies[0], rows[1], *bodies[2:], (8, None)]
    assert sorted(actual, key=repr) == sorted(
        ((*row, *CONFLICTING_COLUMNS) for row in expected), key=repr
    )


def test_report_matches_brute_force(spark_at_scale, sample_root, sample_texts):
    report = collect_by_id(queries.line_dedup(spark_at_scale, sample_root))
    dropped = brute_force_dropped_lines(sample_texts)
    assert any(dropped.values())
    for doc_id, text in sample_texts.items():
        expected_lines = [
            line for n, line in enumerate(text.split("\n")) if n not in dropped[doc_id]
        ]
        assert report[doc_id][1:] == ("\n".join(expected_lines), len(dropped[doc_id]))


def test_numeric_lines_form_templates_only_when_values_repeat(spark):
    rows = [f"{2000 + n} {n}.5 {7 * n}%" for n in range(8)]
    texts = [(n, f"{row}\n555 0100 42") for n, row in enumerate(rows)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    cleaned = remove_recurring_lines(documents, keep_first=False).orderBy("doc_id")
    assert [row.text for row in cleaned.collect()] == rows


def dropped_lines(spark, texts, **options):
    cleaned = collect_by_id(
        remove_recurring_lines(make_df_with_ids(spark, texts), **options)
    )
    return [cleaned[n].dropped_lines for n in range(len(texts))]


def test_deduplicates_long_line_shared_by_two_texts(spark):
    shared = f"{make_text(51, 'long')}\n{make_text(50, 'short')}"
    texts = [f"{make_text(30, n)}\n{shared}" for n in range(2)] + [
        make_text(60, "copied")
    ] * 2
    assert dropped_lines(spark, texts) == [[], [1], [], []]
    assert collect_tuples(recurring_templates(make_df_with_ids(spark, texts))) == [
        (make_text(51, "long"), 2, 0)
    ]


def test_deduplicates_long_passage_of_short_lines_shared_by_two_texts(spark):
    passage = [make_text(30, "one"), "", make_text(30, "two"), make_text(5, "three")]
    bodies = [passage, passage, passage[2:], passage[::-1]]
    texts = [
        "\n".join([make_text(9, n), *body, make_text(9, 10 + n)])
        for n, body in enumerate(bodies)
    ]
    assert dropped_lines(spark, texts) == [[], [1, 3, 4], [], []]


def test_variants_edited_at_different_positions_share_template(spark_at_scale):
    def make_variant(seed, n):
        tokens = ["All", "begin", "alike", *words(17, seed)]
        tokens[3 + n] = "changed"
        return " ".join(tokens)

    texts = [make_variant(seed, n) for seed in range(3) for n in range(5)]
    texts += [make_variant(f"unrelated {n}", n) for n in range(6)]
    assert dropped_lines(spark_at_scale, texts) == ([[]] + [[0]] * 4) * 3 + [[]] * 6


def test_large_leaf_matches_brute_force(spark_at_scale):
    rng = random.Random(1)
    suffixes = [rng.choices(words(4, "few"), k=rng.randint(4, 9)) for _ in range(600)]
    texts = [" ".join(["It", "was", "the", *suffix]) for suffix in suffixes]
    expected = list(brute_force_dropped_lines(dict(enumerate(texts))).values())
    assert any(expected)
    assert dropped_lines(spark_at_scale, texts) == expected


def test_short_lines_with_name_fields_form_templates_but_table_rows_do_not(spark):
    def make_document(n):
        # The names are synthetic test data.
        editor, first_name, last_name, place = words(4, f"names {n}")
        bylines = f"This page edited by {editor}\nThis article was written by {first_name} {last_name}"
        return f"{bylines}\n{2000 + n} 0 0 0 {n}\n{2000 + n} {n}.5 {n}% {place}"

    assert sorted(
        collect_tuples(
            recurring_templates(make_df_with_ids(spark, map(make_document, range(6))))
        )
    ) == [
        ("This article was written by <*> <*>", 6, 0),
        ("This page edited by <*>", 6, 0),
    ]
