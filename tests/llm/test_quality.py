import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyweir.llm import quality_ranker, quality_rules, queries
from tallyweir.llm.quality_rules import (
    BITS,
    MINIMAL,
    STANDARD,
    STRICT,
    compute_quality_metrics,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    collect_by_id,
    make_df,
    make_df_with_ids,
    make_text,
    words,
    write_tables,
)
from tests.support import executed_plan, collect_tuples

# Synthetic low-quality texts, each designed to fail one rule.
LOW_QUALITY_TEXTS = {
    "too_few_words": make_text(49, 1),
    "repeated_phrases": "buy it now " * 30,
    "symbol_heavy": " ".join(f"#{word}" for word in words(60, 2)),
    "odd_word_length": " ".join(word * 5 for word in words(60, 3)),
    "repeated_lines": "".join(f"more\n{make_text(9, n)}\nmore\n" for n in range(8)),
    "shouting": make_text(60, 4).upper(),
    "few_letters": " ".join(map(str, range(100, 160))),
    "bullet_list": "\n".join(f"- {make_text(9, n)}" for n in range(8)),
    "cut_off_lines": "\n".join(f"{make_text(9, n)}..." for n in range(8)),
}


def test_each_rule_sets_its_own_failure_bit(spark):
    texts = [*LOW_QUALITY_TEXTS.values(), make_text(50, 1), make_text(60_000, 2)]
    metrics = collect_by_id(compute_quality_metrics(make_df_with_ids(spark, texts)))
    assert [metrics[n].failure_bits for n in sorted(metrics)] == [
        *map(BITS.get, LOW_QUALITY_TEXTS),
        0,
        0,
    ]


def test_metrics_match_hand_computed_values(spark):
    cases = {
        "a b c d a b c": (7, 7, 0, 0, 6),
        "a a a a": (4, 4, 0, 0, 4),
        "a a a": (3, 3, 0, 0, 0),
        "😀 <b>\n\n \n😀 <b>\n😀 <b>\r\n \n": (6, 12, 6, 1, 6),
        "x\u00a0y\vz": (2, 4, 0, 0, 0),
        "": (0, 0, 0, 0, 0),
        None: (0, 0, 0, 0, 0),
    }
    metrics = collect_by_id(
        compute_quality_metrics(make_df_with_ids(spark, list(cases)))
    )
    assert [metrics[n][1:6] for n in range(len(cases))] == list(cases.values())


def test_ablations_measure_marginal_effect_of_each_rule(spark):
    texts = [*LOW_QUALITY_TEXTS.values(), make_text(10, 1).upper(), make_text(70, 1)]
    rows = quality_rules.ablations(
        compute_quality_metrics(make_df_with_ids(spark, texts))
    ).collect()
    results = {row[:2]: row[2:] for row in rows}
    assert results["v1", "too_few_words"] == (True, 8, 2, 2, 59)
    assert results["v2", "too_few_words"] == (True, 4, 2, 1, 49)
    assert results["v1", "shouting"] == (False, 8, 2, 1, 60)
    assert results["v3", "bullet_list"] == (True, 1, 1, 1, 80)


def test_filter_computes_metrics_once_and_preserves_columns(spark):
    documents = make_df(
        spark,
        enumerate([*LOW_QUALITY_TEXTS.values(), make_text(70, 1)]),
        extra=CONFLICTING_COLUMNS,
    )
    filtered_dfs = [
        quality_rules.keep_passing(documents, policy)
        for policy in (MINIMAL, STANDARD, STRICT)
    ]
    assert [df.count() for df in filtered_dfs] == [8, 4, 1]
    assert collect_tuples(filtered_dfs[2]) == [
        (9, make_text(70, 1), *CONFLICTING_COLUMNS)
    ]
    plan = executed_plan(filtered_dfs[1])
    assert plan.count("sort_array") == 1 and "Exchange" not in plan


def test_ranker_learns_from_preferences_and_applies_quantile_threshold(spark):
    def make_noisy_text(n):
        return " ".join(
            word + "%%" * (pos < n) for pos, word in enumerate(words(100, n))
        )

    features = quality_ranker.text_features(
        make_df_with_ids(spark, [make_noisy_text(n) for n in range(100)])
    )
    rng = random.Random(0)
    pairs = [sorted(rng.sample(range(0, 100, 2), 2)) for _ in range(400)]
    weights = quality_ranker.fit_preferences(
        features, spark.createDataFrame(pairs, "winner int, loser int")
    )
    empty_labels = spark.createDataFrame([], "doc_id long, is_good boolean")
    scored = collect_by_id(
        quality_ranker.calibrate(features, weights, empty_labels, 0.25).score(features)
    )

    held_out_scores = np.array([scored[n].score for n in range(1, 100, 2)])
    assert np.corrcoef(held_out_scores.argsort().argsort(), np.arange(50))[0, 1] < -0.95
    assert sum(row.keep for row in scored.values()) == pytest.approx(75, abs=1)


def test_held_out_accuracy(spark, sample_root):
    labels = pq.read_table(f"{sample_root}/labels.parquet").to_pylist()
    scored = collect_by_id(queries.quality_scores(spark, sample_root))
    for row in scored.values():
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for quality in (0, 1):
        class_rows = [
            scored[row["doc_id"]] for row in labels if row["quality"] == quality
        ]
        assert (
            np.mean([row.predicted == quality for row in class_rows if row.held_out])
            >= 0.85
        )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    documents = [
        (n, make_text(80, n) if n % 3 else make_text(80, n).upper()) for n in range(60)
    ]
    held_out_ids = {
        row.id
        for row in spark.range(60).filter(F.expr("crc32(string(id)) % 5 = 0")).collect()
    }
    results = []
    for flip_labels in (False, True):
        labels = [
            (n, int(bool(n % 3) != (flip_labels and n in held_out_ids)))
            for n in range(60)
        ]
        root = write_tables(
            tmp_path_factory.mktemp("tables"), documents=documents, labels=labels
        )
        results.append(collect_by_id(queries.quality_scores(spark, root)))
    assert results[0] == results[1]
    assert {n for n, row in results[0].items() if row.held_out} == held_out_ids
    assert all(row.predicted == bool(n % 3) for n, row in results[0].items())
