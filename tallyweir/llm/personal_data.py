"""Detect personal data (PII) using weak supervision, with no hand-labelled spans.

Regex patterns generate candidate spans, and three labelers vote on each or abstain: a format check,
a gazetteer lookup and a check of the preceding words. Expectation-maximisation estimates each
labeler's reliability from their agreement across the corpus. The resulting soft labels train a
span classifier, which also uses features that the labelers do not.

Texts and spans are processed entirely in Spark expressions. Both models are fitted on counts of the
distinct combinations of entity kind, votes and span features, which number a few thousand at most.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.llm import fitting
from tallyweir.llm.documents import (
    bind,
    join_findings,
    keyed_documents,
    keyed_texts,
    named_struct,
    unpack_with_text,
)
from tallyweir.llm.personal_kinds import KINDS, OTHER_CUES, EntityKind
from tallyweir.operators.joins import skew_join
from tallyweir.storage.scratch import materialize, save, temporary_table

# Prior reliability of each labeler, before fitting on the corpus.
LABELERS = {"regex": 0.9, "gazetteer": 0.8, "context": 0.8}
_PRIOR_VOTES = 50
_POSITIVE_SHARE = 0.3
_PENALTY = 0.05
_SPAN_FEATURES = ("is_long", "is_assigned", "is_grouped", "starts_sentence")
_CONTEXT_CHARS = 40


@dataclass(frozen=True)
class SpanModel:
    """The estimated reliability of each labeler, and the weights of the final classifier."""

    reliabilities: dict[str, float]
    weights: dict[str, float]

    def probability(self) -> Column:
        features = _features()
        columns = [features[name] for name in self.weights]
        return fitting.probability(
            fitting.linear_combination(columns, list(self.weights.values()))
        )


def find_personal_data(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` for each row, ordered by start and then kind.

    A span has ``start`` and ``end`` (code point offsets, end exclusive), ``kind``, ``probability``
    and ``certain``. Spans flagged ``certain`` are always reported. Others must meet ``threshold``
    and must not be nested inside another span. Null or empty text has no spans.
    """
    scanned = materialize(_scan(documents))
    with_spans = skew_join(
        scanned.select("row"), _spans(scanned, threshold), "row", "left"
    )
    return with_spans.select(
        "row.doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def redact(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Replace each detected span with a placeholder for its kind, such as ``[email]``.

    All other columns are preserved. Null text stays null.
    """
    spans = _spans(materialize(_scan(documents)), threshold)
    findings = save(spans, extra_bytes=F.sum(80 * F.size("spans")))
    text = F.col("document.text")
    redacted = F.when(F.isnull("spans"), text).otherwise(
        _replace_spans(text, F.col("spans"))
    )
    return unpack_with_text(
        join_findings(keyed_documents(documents), findings, "left"), redacted
    )


def fit_span_model(documents: DataFrame) -> SpanModel:
    """Fit and return the model that ``find_personal_data`` would use for these documents."""
    with temporary_table(_scan(documents)) as scanned:
        return _fit(_apply_labelers(_locate_candidates(scanned)))


def _scan(documents: DataFrame) -> DataFrame:
    """Extract regex matches per ``row``, with the length and suffix of the ``gap`` before each."""
    text = F.col("text")

    def extract_matches(kind_no: int, kind: EntityKind) -> Column:
        def build_match_structs(values: Column, gaps: Column) -> Column:
            return F.transform(
                values,
                lambda value, i: named_struct(
                    kind_no=kind_no,
                    match_no=i,
                    value=value,
                    gap=F.length(gaps[i]),
                    before=F.right(gaps[i], F.lit(_CONTEXT_CHARS)),
                ),
            )

        def attach_gaps(values: Column) -> Column:
            gaps = F.when(F.size(values) > 0, F.split(text, kind.pattern))
            return bind(
                gaps, lambda bound_gaps: build_match_structs(values, bound_gaps)
            )

        return bind(F.regexp_extract_all(text, F.lit(kind.pattern), 0), attach_gaps)

    matches = F.concat(
        *(extract_matches(kind_no, kind) for kind_no, kind in enumerate(KINDS))
    )
    return keyed_texts(documents).select("row", matches.alias("matches"))


def _locate_candidates(scanned: DataFrame) -> DataFrame:
    """Return one row per candidate, with offsets from a running sum of gap and match lengths."""
    matches = scanned.select("row", F.inline("matches")).distinct()
    running_window = Window.partitionBy("row", "kind_no").orderBy("match_no")
    with_end = matches.withColumn(
        "end", F.sum(F.col("gap") + F.length("value")).over(running_window)
    )
    return with_end.withColumn("start", F.col("end") - F.length("value"))


def _apply_labelers(candidates: DataFrame) -> DataFrame:
    value = F.col("value")
    left_context = F.col("before")

    def dispatch_by_kind(build_expr: Callable[[EntityKind], Column]) -> Column:
        cases = (
            F.when(F.col("kind_no") == i, build_expr(kind))
            for i, kind in enumerate(KINDS)
        )
        return F.coalesce(*cases)

    def vote(is_positive: Column, is_negative: Column) -> Column:
        return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)

    def is_preceded_by(cues: str) -> Column:
        return left_context.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*+\z"
        )

    well_formed = F.col("well_formed")
    validated = candidates.withColumn(
        "well_formed", dispatch_by_kind(lambda kind: kind.well_formed(value))
    )
    columns = {
        "regex": vote(well_formed, ~well_formed),
        "gazetteer": dispatch_by_kind(
            lambda kind: vote(kind.known(value), kind.harmless(value))
        ),
        "context": vote(
            dispatch_by_kind(lambda kind: is_preceded_by(kind.cues)),
            is_preceded_by(OTHER_CUES),
        ),
        "certain": dispatch_by_kind(lambda kind: F.lit(kind.certain)) & well_formed,
        "is_long": F.length(value) >= 16,
        "is_assigned": left_context.rlike(r"""[:=] ?["']?\z"""),
        "is_grouped": value.rlike("[ .-]"),
        "starts_sentence": left_context.rlike(r"(?:\A|\n|[.!?] )\z"),
    }
    return validated.withColumns(columns).select(
        "row", "kind_no", "start", "end", *columns
    )


def _features() -> dict[str, Column]:
    return {
        "bias": F.lit(1),
        **{name: F.col(name).cast("int") for name in (*LABELERS, *_SPAN_FEATURES)},
        **{
            kind.name: (F.col("kind_no") == i).cast("int")
            for i, kind in enumerate(KINDS)
        },
    }


def _fit(candidates: DataFrame) -> SpanModel:
    features = _features()
    combinations = candidates.groupBy("kind_no", *LABELERS, *_SPAN_FEATURES).count()
    rows = sorted(combinations.select("count", *features.values()).collect())
    matrix = np.array(rows, float).reshape(-1, 1 + len(features))
    counts, x = matrix[:, 0], matrix[:, 1:]
    votes = x[:, [list(features).index(name) for name in LABELERS]]

    priors = np.array(list(LABELERS.values()))
    reliabilities = fitting.estimate_reliabilities(
        votes, counts, _POSITIVE_SHARE, priors, _PRIOR_VOTES
    )
    soft_labels = fitting.posterior(votes, reliabilities, _POSITIVE_SHARE)
    weights = fitting.fit_logistic(x, soft_labels, counts, _PENALTY)
    return SpanModel(
        dict(zip(LABELERS, reliabilities.tolist())),
        dict(zip(features, weights.tolist())),
    )


def _spans(scanned: DataFrame, threshold: float) -> DataFrame:
    """Score the candidates and return the accepted ``spans`` for each ``row`` that has any."""
    candidates = materialize(_apply_labelers(_locate_candidates(scanned)))
    scored = candidates.withColumn("probability", _fit(candidates).probability())
    accepted = scored.filter(F.col("certain") | (F.col("probability") >= threshold))

    span_window = Window.partitionBy("row").orderBy("start", F.desc("end"), "kind_no")
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    outermost = accepted.withColumn("reach", max_previous_end).filter(
        "certain OR end > ifnull(reach, 0)"
    )

    kind_names = F.lit([kind.name for kind in KINDS])
    span = F.struct(
        "start",
        "end",
        kind_names[F.col("kind_no")].alias("kind"),
        "probability",
        "certain",
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "kind_no", span.alias("span")))
    )
    return outermost.groupBy("row").agg(sorted_spans.span.alias("spans"))


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a ``[kind]`` placeholder. Overlapping spans are fully redacted."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap_text = F.substr(
            text, acc.end + 1, F.greatest(span.start - acc.end, F.lit(0))
        )
        redacted = F.concat(acc.text, gap_text, F.lit("["), span.kind, F.lit("]"))
        return named_struct(text=redacted, end=F.greatest(acc.end, span.end))

    initial = named_struct(text="", end=F.lit(0).cast("long"))
    return F.aggregate(
        spans,
        initial,
        redact_span,
        lambda acc: F.concat(acc.text, F.substr(text, acc.end + 1)),
    )
