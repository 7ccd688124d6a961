"""Heuristic quality rules, with results stored so that a policy change needs no text rescan.

The metrics table holds each document's text metrics and one bit for every rule that it fails. A
policy is a bitmask over those bits.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.documents import bind, share, split_words, text_or_empty

# Failure predicates over a document's metrics ``m``. A rule's position determines its bit, so
# new rules must be appended to stay compatible with stored metrics tables.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_few_words": lambda m: m.n_words < 50,
    "repeated_phrases": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "symbol_heavy": lambda m: share(m.n_symbols, m.n_words) > 0.1,
    "odd_word_length": lambda m: ~share(m.word_chars, m.n_words).between(2, 15),
    "repeated_lines": lambda m: share(m.n_dup_lines, m.n_lines) > 0.5,
    "shouting": lambda m: share(m.n_capitals, m.n_letters) > 0.5,
    "few_letters": lambda m: share(m.n_letters, m.word_chars) < 0.5,
    "bullet_list": lambda m: share(m.n_bullet_lines, m.n_lines) > 0.9,
    "cut_off_lines": lambda m: share(m.n_ellipsis_lines, m.n_lines) > 0.3,
}
BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A named set of rules. A document passes if it fails none of them."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum({BITS[name] for name in self.rules})

    def passes(self, failure_bits: Column) -> Column:
        return failure_bits.bitwiseAND(self.mask) == 0


MINIMAL = Policy("v1", ("too_few_words", "repeated_phrases"))
STANDARD = Policy(
    "v2", (*MINIMAL.rules, "symbol_heavy", "odd_word_length", "shouting", "few_letters")
)
STRICT = Policy(
    "v3", (*STANDARD.rules, "repeated_lines", "bullet_list", "cut_off_lines")
)
POLICIES = (MINIMAL, STANDARD, STRICT)


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, all metrics and ``failure_bits`` for each row, without a shuffle.

    Null or empty text gets 0 for every metric and therefore fails ``too_few_words``.
    """
    evaluated = _evaluate_rules(documents, F.col("doc_id").cast("long"))
    return evaluated.select("doc_id", "measured.*", "failure_bits")


def keep_passing(documents: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the rows that pass ``policy``, preserving all input columns."""
    evaluated = _evaluate_rules(documents, F.struct("*").alias("document"))
    return evaluated.filter(policy.passes(F.col("failure_bits"))).select("document.*")


def ablations(
    metrics_df: DataFrame, policies: tuple[Policy, ...] = POLICIES
) -> DataFrame:
    """Compute the impact of each rule under each policy. Empty input returns no rows.

    ``n_failing`` counts the documents that fail the rule. ``n_decided`` counts those that fail no
    other rule in the policy, and ``words_decided`` is their total word count. These documents are
    retained if the rule is disabled and filtered out if it is enabled.
    """
    failure_counts = metrics_df.groupBy("failure_bits").agg(
        F.count("*").alias("n_documents"), F.sum("n_words").alias("n_words")
    )
    bits = F.col("failure_bits")
    cases = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(rule).alias("rule"),
            F.lit(rule in policy.rules).alias("enforced"),
            policy.passes(bits).alias("passes"),
            (bits.bitwiseAND(bit) != 0).alias("fails"),
            (bits.bitwiseAND(policy.mask | bit) == bit).alias("decides"),
        )
        for policy in policies
        for rule, bit in BITS.items()
    ]
    return (
        failure_counts.select("n_documents", "n_words", F.inline(F.array(*cases)))
        .groupBy("policy", "rule", "enforced")
        .agg(
            F.expr("sum(if(passes, n_documents, 0)) AS n_kept"),
            F.expr("sum(if(fails, n_documents, 0)) AS n_failing"),
            F.expr("sum(if(decides, n_documents, 0)) AS n_decided"),
            F.expr("sum(if(decides, n_words, 0)) AS words_decided"),
        )
    )


def _evaluate_rules(documents: DataFrame, passthrough_col: Column) -> DataFrame:
    # explode() stops the optimizer from inlining the metrics into every filter that uses them.
    metrics = F.explode(F.array(_compute_text_metrics(text_or_empty())))
    metrics_df = documents.select(passthrough_col, metrics.alias("measured"))
    failures = (
        F.when(predicate(F.col("measured")), BITS[name]).otherwise(0).cast("long")
        for name, predicate in RULES.items()
    )
    return metrics_df.withColumn(
        "failure_bits", reduce(lambda acc, x: acc.bitwiseOR(x), failures)
    )


def _compute_text_metrics(text: Column) -> Column:
    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))

    def build_metrics(words: Column, lines: Column) -> Column:
        def count_matching_lines(pattern: str) -> Column:
            return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _words_in_repeated_triples(words),
            "n_lines": F.size(lines),
            "n_letters": count_chars(r"\p{L}\p{M}"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_bullet_lines": count_matching_lines(r"^\s*+[-*•‣◦]\s"),
            "n_ellipsis_lines": count_matching_lines(r"(?:\.\.\.|…)\s*+\z"),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return bind(
        split_words(text),
        lambda words: bind(lines, lambda bound: build_metrics(words, bound)),
    )


def _words_in_repeated_triples(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent."""

    def trigram_at(start: Column) -> Column:
        trigram = F.concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return F.struct(trigram.alias("triple"), start.alias("at"))

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            before = F.get(sorted_trigrams, index - 1)
            after = F.get(sorted_trigrams, index + 1)
            return (entry.triple == before.triple) | (entry.triple == after.triple)

        positions = F.transform(
            F.filter(sorted_trigrams, is_duplicate),
            lambda e: F.sequence(e.at, e.at + 2),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    trigrams = F.transform(F.sequence(F.lit(0), F.size(words) - 3), trigram_at)
    return F.when(
        F.size(words) > 3, bind(F.sort_array(trigrams), count_covered_words)
    ).otherwise(0)
