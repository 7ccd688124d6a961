"""PII detection and redaction tests. All names, addresses, numbers and credentials are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from tallyweir.llm import fitting, queries
from tallyweir.llm.personal_data import find_personal_data, fit_span_model, redact
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMNS,
    collect_by_id,
    make_df,
    make_df_with_ids,
    make_text,
)
from tests.support import collect_tuples


def is_card(value):
    digits = [int(c) for c in reversed(value) if c.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= sum(map(str.isdigit, value)) <= 15,
    ),
}


def find_high_confidence_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_high_confidence_spans_match_reference_patterns(spark_at_scale):
    rng = random.Random(0)
    fragments = [
        *"@.. -+_(é😀\n",
        "a",
        "b.c",
        "0",
        "25",
        "256",
        "007",
        "1.2",
        "4111 1111",
        "+49 30",
    ]
    fragments += [
        "x@y.z",
        "10.0.0.1",
        "4111111111111111",
        "0" * 12,
        "555-0100",
        "9" * 30,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(600)]
    texts += [*EDGE_CASE_TEXTS, "a@b.c_d@e.f", "1.2.3.999.1.2.3.4", "1.2.3.4@5.6.7.8"]
    results = collect_by_id(find_personal_data(make_df_with_ids(spark_at_scale, texts)))
    for n, text in enumerate(texts):
        actual = [
            (span.kind, span.start, span.end)
            for span in results[n].spans
            if span.certain
        ]
        assert actual == find_high_confidence_spans(text)


def test_long_runs_avoid_stack_overflow_and_quadratic_time(spark):
    runs = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000,
        "Ab " * 70_000,
        "a@b" + ".c" * 100_000,
    ]
    results = collect_by_id(
        find_personal_data(make_df_with_ids(spark, [f"{run}; x@y.z" for run in runs]))
    )
    assert [results[n].spans[-1].start for n in range(5)] == [
        len(run) + 2 for run in runs
    ]


def test_labelers_detect_spans_beyond_high_confidence_patterns(spark):
    cases = {
        "Dear Maria Okonkwo, welcome.": [("person", "Maria Okonkwo")],
        "It was signed by Zork Blatt today.": [("person", "Zork Blatt")],
        "We met Peter Vandel there.": [("person", "Peter Vandel")],
        "Call 415-555-0134 tonight.": [("local_phone", "415-555-0134")],
        "Call +1 (415) 555-0134 tonight.": [("phone", "+1 (415) 555-0134")],
        "My SSN is 219-09-9999.": [("national_id", "219-09-9999")],
        "Write to kim [at] post [dot] test.": [
            ("spelled_email", "kim [at] post [dot] test")
        ],
        "Use password=f00dfeed1234abcd now.": [("secret", "f00dfeed1234abcd")],
        "See commit f00dfeed1234abcd now.": [],
        "The Apache License applies in New York.": [],
        "Your order 1234567890123456 left on 2021-03-04.": [],
        "Release 300.1.2.3 is out.": [],
        make_text(300, 1): [],
    }
    results = collect_by_id(find_personal_data(make_df_with_ids(spark, list(cases))))
    for n, (text, expected) in enumerate(cases.items()):
        assert [
            (span.kind, text[span.start : span.end]) for span in results[n].spans
        ] == expected


def test_estimates_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.8, 0.62])
    labels = np.where(rng.random((50_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((50_000, 3)) < true_reliabilities, labels, -labels)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated = fitting.estimate_reliabilities(
        patterns, counts, 0.3, np.full(3, 0.8), 50
    )
    assert estimated == pytest.approx(true_reliabilities, abs=0.02)


def test_disagreeing_labeler_gets_low_reliability(spark):
    texts = [f"About your order kim{n}@gmail.test" for n in range(300)]
    reliabilities = fit_span_model(make_df_with_ids(spark, texts)).reliabilities
    assert reliabilities["context"] < 0.6 < 0.9 < reliabilities["gazetteer"]


def test_fully_redacts_overlapping_spans(spark):
    rows = [
        (1, "é 1.2.3.4@5.6.7.8 😀 x@y.z"),
        (1, "plain"),
        (None, "a@b.c!"),
        (2, None),
    ] * 2
    redacted = collect_tuples(redact(make_df(spark, rows, extra=CONFLICTING_COLUMNS)))
    expected = [
        (1, "é [email][ip][ip] 😀 [email]"),
        rows[1],
        (None, "[email]!"),
        rows[3],
    ] * 2
    assert sorted(redacted, key=repr) == sorted(
        ((*r, *CONFLICTING_COLUMNS) for r in expected), key=repr
    )


def test_report_matches_reference_patterns(spark, sample_root, sample_texts):
    report = collect_by_id(queries.personal_data_spans(spark, sample_root))
    for doc_id, text in sample_texts.items():
        spans, row = find_high_confidence_spans(text), report[doc_id]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(s[0] == kind for s in spans) for kind in REFERENCE_PATTERNS
        ]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert re.search("[0-9@]|AKIA", text) or not row.spans
