"""Score document quality with a Bradley-Terry model trained on preference pairs.

A document's utility is a linear function of its text features. One document is preferred to another
with probability ``sigmoid(u_winner - u_loser)``, so the weights are fitted by logistic regression
on the feature differences. This determines a ranking but no intercept, so the threshold between
good and bad documents is a quantile of the utilities of the whole corpus.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.llm import fitting
from tallyweir.llm.batches import Batches, Words, map_batches, split_text_batches
from tallyweir.llm.documents import WHITE_SPACE, text_or_empty
from tallyweir.operators.joins import sift, skew_join
from tallyweir.storage.scratch import materialize, save

_PROSE_PUNCTUATION = ".,;:'\"-()"
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "prose_marks": _PROSE_PUNCTUATION.encode(),
    "exclamations": b"!?",
    "symbols": string.punctuation.encode().translate(
        None, f"{_PROSE_PUNCTUATION}!?".encode()
    ),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "non_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MASKS = np.array(
    [[b in members for b in range(256)] for members in _BYTE_CLASSES.values()]
)
# Length features saturate at these word counts, since length matters little for long texts.
_LENGTH_KNOTS = (16, 32, 64, 128)
FEATURES = (
    *_BYTE_CLASSES,
    "repeated_words",
    "repeated_triples",
    "repeated_lines",
    "commonest_word",
    *(f"length_up_to_{knot}" for knot in _LENGTH_KNOTS),
)

# Bin width of the utility histogram. The features are bounded, so the number of bins is too.
_BIN_WIDTH = 0.01


@dataclass(frozen=True)
class Ranker:
    """Feature weights and the decision threshold ``cut``, the corpus utility at ``quantile``."""

    weights: dict[str, float]
    quantile: float
    cut: float

    def score(self, features_df: DataFrame, score_at_cut: float = 0.5) -> DataFrame:
        """Return ``doc_id``, a ``score`` in [0, 1] and ``keep`` (``score >= score_at_cut``)."""
        log_odds = (
            _utility(self.weights) - self.cut + float(fitting.logit(score_at_cut))
        )
        scored = features_df.select(
            "doc_id", fitting.probability(log_odds).alias("score")
        )
        return scored.withColumn("keep", F.col("score") >= score_at_cut)


def rank_by_labels(
    documents: DataFrame,
    labels: DataFrame,
    quantile: float | None = None,
    score_at_cut: float = 0.5,
    max_labelled: int = 10_000,
) -> DataFrame:
    """Train on (``doc_id``, ``is_good``) labels; return ``doc_id``, ``score`` and ``keep`` per row.

    The weights are fitted on at most ``max_labelled`` labelled documents. The threshold is
    calibrated on all documents and labels: it is set at ``quantile`` if given, otherwise at the
    quantile with the fewest misclassifications. Null labels, null ids and ids with conflicting
    labels are ignored in training. With a single class or no labels, all texts get the same score.
    Null text is scored as empty text.
    """
    features_df = materialize(text_features(documents))
    label_bounds = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.min("is_good").alias("is_good"), F.max("is_good").alias("at_best")
    )
    labels = label_bounds.filter("doc_id IS NOT NULL AND is_good = at_best").drop(
        "at_best"
    )
    weights = fit_preferences(features_df, preference_pairs(labels, max_labelled))
    return calibrate(features_df, weights, labels, quantile).score(
        features_df, score_at_cut
    )


def text_features(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the ``features`` of its full text, all in [0, 1]."""

    def featurize_batches(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            words = Words.split(batch["text"], WHITE_SPACE)
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            unigrams = np.split(words.hashes, words.first[1:-1])
            trigrams = np.split(words.gram_hashes(3), words.first[1:-1])
            features = pa.array(
                map(_compute_features, texts, unigrams, trigrams),
                pa.list_(pa.float32()),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "features": features})

    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return map_batches(texts, featurize_batches, "doc_id long, features array<float>")


def _compute_features(
    text: bytes, words: np.ndarray, triples: np.ndarray
) -> np.ndarray:
    def duplicate_ratio(n_distinct: int, n: int) -> float:
        return (n - n_distinct) / max(n, 1)

    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    _, word_counts = np.unique(words, return_counts=True)
    _, trigram_counts = np.unique(triples, return_counts=True)
    lines = [line for line in text.split(b"\n") if line.strip()]
    features = [
        *np.sqrt(_BYTE_CLASS_MASKS @ byte_counts / max(len(text), 1)),
        duplicate_ratio(len(word_counts), len(words)),
        duplicate_ratio(len(trigram_counts), len(triples)),
        duplicate_ratio(len(set(lines)), len(lines)),
        word_counts.max(initial=0) / max(len(words), 1),
        *np.minimum(np.log1p(len(words)) / np.log1p(_LENGTH_KNOTS), 1),
    ]
    return np.array(features, np.float32)


def preference_pairs(
    labels: DataFrame, max_labelled: int, pairs_per_doc: int = 8
) -> DataFrame:
    """Build (good ``winner``, bad ``loser``) pairs from a random sample of the labelled ids.

    Each sampled document is paired with ``pairs_per_doc`` random documents of the opposite class.
    """
    sample_key = F.xxhash64("doc_id")
    index_in_class = (
        F.row_number().over(Window.partitionBy("is_good").orderBy(sample_key)) - 1
    )
    indexed = (
        labels.orderBy(sample_key)
        .limit(max_labelled)
        .withColumn("seat", index_in_class)
    )
    sample = save(indexed, n_good=F.count_if("is_good"))
    n_good = sample.figures["n_good"]

    n_opposite = F.when(F.col("is_good"), sample.count - n_good).otherwise(n_good)
    draws = sample.rows.withColumn(
        "draw", F.explode(F.sequence(F.lit(1), F.lit(pairs_per_doc)))
    )
    pair_keys = draws.select(
        F.col("doc_id").alias("challenger"),
        (~F.col("is_good")).alias("is_good"),
        F.pmod(F.xxhash64("doc_id", "draw"), F.greatest(n_opposite, F.lit(1))).alias(
            "seat"
        ),
    )
    return pair_keys.join(sample.rows, ["is_good", "seat"]).selectExpr(
        "if(is_good, doc_id, challenger) AS winner",
        "if(is_good, challenger, doc_id) AS loser",
    )


def fit_preferences(
    features_df: DataFrame,
    pairs: DataFrame,
    max_pairs: int = 100_000,
    penalty: float = 1e-4,
) -> dict[str, float]:
    """Fit the weights on a random sample of at most ``max_pairs`` (``winner``, ``loser``) id pairs.

    ``penalty`` is the L2 penalty per pair. Feature rows are deduplicated by ``doc_id``.
    """
    pairs = pairs.select(F.col("winner").cast("long"), F.col("loser").cast("long"))
    paired = sift(
        features_df,
        pairs.selectExpr("explode(array(winner, loser)) doc_id"),
        ["doc_id"],
    )
    features_by_id = paired.groupBy("doc_id").agg(F.min("features"))
    for side in ("winner", "loser"):
        pairs = skew_join(pairs, features_by_id.toDF(side, f"{side}_features"), side)
    differences = F.zip_with("winner_features", "loser_features", lambda a, b: a - b)
    examples = pairs.select(
        F.xxhash64("winner", "loser").alias("draw"), differences.alias("x")
    )
    sample = examples.orderBy("draw").limit(max_pairs).toArrow()["x"].combine_chunks()

    x = sample.flatten().to_numpy().astype(float).reshape(-1, len(FEATURES))
    wins = np.ones(len(x))
    weights = fitting.fit_logistic(x, wins, wins, penalty * max(len(x), 1))
    return dict(zip(FEATURES, weights.tolist()))


def calibrate(
    features_df: DataFrame,
    weights: dict[str, float],
    labels: DataFrame,
    quantile: float | None = None,
) -> Ranker:
    """Choose the threshold from a utility histogram of all documents. Ties are never split."""
    binned = features_df.select(
        "doc_id", F.floor(_utility(weights) / _BIN_WIDTH).alias("bin")
    )
    histogram = (
        skew_join(binned, labels, "doc_id", "left")
        .groupBy("bin")
        .agg(F.count("*"), F.count_if("is_good"), F.count_if(~F.col("is_good")))
    )
    if not (rows := sorted(histogram.collect())):
        return Ranker(weights, quantile=0.0, cut=0.0)

    bins, *counts = np.array(rows).T
    total_below, good_below, bad_below = (
        np.concatenate([[0], np.cumsum(n)]) for n in counts
    )
    # Candidate thresholds are the midpoints between consecutive non-empty bins.
    thresholds = (
        (np.append(bins[0] - 2, bins) + np.append(bins, bins[-1] + 2) + 1)
        / 2
        * _BIN_WIDTH
    )
    quantiles = total_below / total_below[-1]
    losses = good_below - bad_below if quantile is None else abs(quantiles - quantile)
    best = np.flatnonzero(losses == losses.min())
    # Break ties by keeping all documents if that is optimal, otherwise by the widest margin.
    chosen = (
        best[abs(thresholds[best] - thresholds[best[[0, -1]]].mean()).argmin()]
        if best[0]
        else 0
    )
    return Ranker(weights, float(quantiles[chosen]), float(thresholds[chosen]))


def _utility(weights: dict[str, float]) -> Column:
    features = [F.col("features")[index] for index in range(len(FEATURES))]
    return fitting.linear_combination(features, [weights[name] for name in FEATURES])
