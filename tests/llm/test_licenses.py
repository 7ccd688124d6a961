import random
import re

import pytest

from tallyweir.llm import queries
from tallyweir.llm.license_notices import NOTICES, Notice
from tallyweir.llm.licenses import compute_idf, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_df_with_ids,
    make_text,
    write_tables,
)

PERMISSION_NOTICE = next(
    notice.text for notice in NOTICES if notice.text.startswith("Permission is")
)


def brute_force_license_matches(text):
    tokens = [
        w.decode()
        for w in re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
    ]
    matches = [
        (pos, label)
        for phrase, label in queries.LICENSE_NAMES.items()
        for pos in range(len(tokens))
        if tokens[pos : pos + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_detects_every_notice_embedded_in_text(spark):
    texts = [
        f"{make_text(30, 1)}\n{notice.text.upper()}\n{make_text(30, 2)}"
        for notice in NOTICES
    ]
    results = collect_by_id(scan_licenses(make_df_with_ids(spark, texts)))
    for n, notice in enumerate(NOTICES):
        assert (notice.label, 1.0) in map(tuple, results[n].licenses)


def test_matching_tolerates_edits_but_requires_key_phrases_and_word_order(spark):
    fragmented = PERMISSION_NOTICE.replace("granted,", f"granted, {make_text(30, 1)}")
    texts = [
        PERMISSION_NOTICE.replace("any person", "any natural or legal person").replace(
            "associated ", ""
        ),
        PERMISSION_NOTICE.replace("is hereby granted", "is hereby not granted"),
        fragmented.replace("documentation", f"documentation {make_text(30, 2)}"),
        "without restriction permission is hereby granted "
        + " ".join(PERMISSION_NOTICE.split()[::-1]),
        f"{make_text(60_000, 3)} {PERMISSION_NOTICE}",
    ]
    background_texts = [
        "this is a copy of the free software, to any person and in files"
    ] * 20
    results = collect_by_id(
        scan_licenses(make_df_with_ids(spark, texts + background_texts))
    )
    labels = [[match.label for match in results[n].licenses] for n in range(5)]
    assert labels == [["mit"], [], [], [], ["mit"]]
    assert 0.6 <= results[0].licenses[0].score < 1


def test_idf_uses_document_frequency(spark):
    documents = make_df_with_ids(spark, ["mit mit mit license", "License", None])
    idf = compute_idf(documents, [Notice("x", "MIT license text")])
    assert idf["text"] > idf["mit"] > idf["license"] > 1


def test_rejects_key_phrase_missing_from_notice():
    with pytest.raises(ValueError, match="not in the notice"):
        Notice("x", "some words", ("other words",))


def test_report_matches_brute_force(spark_at_scale, tmp_path, sample_texts):
    rng = random.Random(0)
    parts = [
        "MIT",
        "mİt",
        "Apache",
        "license",
        "License.",
        "licenses",
        "general-public",
        "é",
        "\n",
    ]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, *sample_texts.values()]
    root = write_tables(tmp_path, documents=list(enumerate(texts)))
    report = collect_by_id(queries.license_labels(spark_at_scale, root))
    for n, text in enumerate(texts):
        row = report[n]
        assert row[1:6] == brute_force_license_matches(text)
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0.6 <= row.score <= 1 if row.labels else row.score == 0
