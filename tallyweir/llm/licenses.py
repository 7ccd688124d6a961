"""Detect license notices using a positional index of their rarest words.

The inverse document frequency (IDF) of each notice word is computed over the corpus. Each notice is
indexed by its highest-IDF words (anchors) and their positions. The anchors found in a document are
looked up in the index, and postings that imply the same start position form a candidate match. A
candidate is accepted if it has enough anchor weight and all of the notice's key phrases.

The corpus is read twice, and anchors are shuffled only for documents that contain a key phrase. The
index size is proportional to the list of notices.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.documents import (
    bind,
    keyed_texts,
    literal_table,
    named_struct,
    text_or_empty,
)
from tallyweir.llm.license_notices import NOTICES, Notice
from tallyweir.operators.joins import skew_join
from tallyweir.storage.scratch import materialize

# Each term is either a weighted anchor or a key phrase with zero weight.
_INDEX_SCHEMA = (
    "term string, is_phrase boolean, notice int, offset int, weight double, "
    "label string, n_phrases int"
)


def scan_licenses(
    documents: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    min_score: float = 0.6,
    slop: int = 4,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, detected ``licenses`` and key ``phrases`` for each row.

    Words are runs of letters, digits and non-ASCII characters, and matching ignores ASCII case.
    ``licenses`` is sorted by ``label``. Each entry has the ``score`` of its best match: the fraction
    of total anchor IDF found at the expected positions, within a tolerance of ``slop`` words.
    ``phrases`` lists every occurrence in order, with ``start`` as a zero-based word position. Null
    text is treated as empty.
    """
    idf = compute_idf(documents, notices)
    postings = [
        posting for item in enumerate(notices) for posting in _postings(*item, idf)
    ]
    scanned_df = materialize(_scan(documents, postings, idf))

    index_df = F.broadcast(
        literal_table(documents.sparkSession, postings, _INDEX_SCHEMA)
    )
    hits_df = scanned_df.select("row", F.inline("terms")).join(
        index_df, ["term", "is_phrase"]
    )
    result_df = skew_join(
        scanned_df.drop("terms"),
        _match_licenses(hits_df, min_score, slop),
        "row",
        "left",
    )
    licenses = F.coalesce("licenses", F.array()).alias("licenses")
    return result_df.select("row.doc_id", "n_words", licenses, "phrases")


def compute_idf(documents: DataFrame, notices: Sequence[Notice]) -> dict[str, float]:
    """Compute the smoothed IDF of each notice word across all documents."""
    vocabulary = sorted({word for notice in notices for word in notice.words})
    matched_words = F.array_intersect(
        _words(text_or_empty()), F.lit(vocabulary).cast("array<string>")
    )
    # Append an empty-string sentinel so the same aggregation also counts the documents.
    words_df = documents.select(
        F.explode(F.array_append(matched_words, "")).alias("word")
    )
    doc_freq = dict(words_df.groupBy("word").count().collect())
    n_docs = doc_freq.get("", 0)
    return {
        word: 1 + math.log((1 + n_docs) / (1 + doc_freq.get(word, 0)))
        for word in vocabulary
    }


def _words(text: Column) -> Column:
    # Notices are ASCII, and the Kelvin sign is the only other character that lowercases to ASCII.
    lowered = F.lower(
        F.replace(text, F.lit("\N{KELVIN SIGN}"), F.lit("\N{REPLACEMENT CHARACTER}"))
    )
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _positions_by_idf(words: Sequence[str], idf: Mapping[str, float]) -> list[int]:
    """Return word positions sorted by descending IDF."""
    return sorted(range(len(words)), key=lambda pos: -idf[words[pos]])


def _postings(
    notice_id: int, notice: Notice, idf: Mapping[str, float]
) -> Iterator[dict]:
    """Yield index postings for a notice's key phrases and anchors.

    The anchors are the rarer half of the notice's words plus the rarest word of each key phrase.
    """
    metadata = {
        "notice": notice_id,
        "label": notice.label,
        "n_phrases": len(notice.phrases),
    }
    words = notice.words
    anchors = set(_positions_by_idf(words, idf)[: (len(words) + 1) // 2])
    for phrase in notice.phrases:
        start = notice.place_of(phrase)
        anchors.add(start + _positions_by_idf(phrase, idf)[0])
        yield metadata | {
            "term": " ".join(phrase),
            "is_phrase": True,
            "offset": start,
            "weight": 0,
        }
    total_idf = sum(idf[words[pos]] for pos in anchors)
    for pos in sorted(anchors):
        weight = idf[words[pos]] / total_idf
        yield metadata | {
            "term": words[pos],
            "is_phrase": False,
            "offset": pos,
            "weight": weight,
        }


def _scan(
    documents: DataFrame, postings: list[dict], idf: Mapping[str, float]
) -> DataFrame:
    """Return each ``row`` with its key ``phrases`` and, if any, the positions of its ``terms``."""
    anchors = sorted(
        {posting["term"] for posting in postings if not posting["is_phrase"]}
    )
    phrases_by_anchor = defaultdict(list)
    for phrase in sorted(
        {posting["term"] for posting in postings if posting["is_phrase"]}
    ):
        offset = _positions_by_idf(tokens := phrase.split(), idf)[0]
        phrases_by_anchor[tokens[offset]].append(
            {"phrase": phrase, "lead": offset, "words": tokens}
        )
    phrase_lookup = F.from_json(
        F.lit(json.dumps(phrases_by_anchor)),
        "map<string, array<struct<phrase: string, lead: int, words: array<string>>>>",
    )

    def find_phrases(words: Column, positions: Column) -> Column:
        def match_at_anchor(pos: Column) -> Column:
            def match_phrase(entry: Column) -> Column:
                start = pos - entry["lead"]
                actual_words = F.when(
                    start >= 0, F.slice(words, start + 1, F.size(entry.words))
                )
                phrase_match = named_struct(
                    start=start.cast("long"), phrase=entry.phrase
                )
                return F.when(actual_words == entry.words, phrase_match)

            return F.transform(
                F.try_element_at(phrase_lookup, words[pos]), match_phrase
            )

        candidates = F.flatten(F.array_compact(F.transform(positions, match_at_anchor)))
        return F.sort_array(F.array_compact(candidates))

    def build_result(words: Column, positions: Column, phrases: Column) -> Column:
        terms = F.concat(
            F.transform(
                positions,
                lambda pos: named_struct(term=words[pos], is_phrase=False, at=pos),
            ),
            F.transform(
                phrases,
                lambda p: named_struct(term=p.phrase, is_phrase=True, at=p.start),
            ),
        )
        n_words = F.size(words).cast("long")
        return named_struct(
            n_words=n_words, phrases=phrases, terms=F.when(F.size(phrases) > 0, terms)
        )

    def scan_words(words: Column) -> Column:
        def scan_anchors(positions: Column) -> Column:
            return bind(
                find_phrases(words, positions), partial(build_result, words, positions)
            )

        anchor_positions = F.transform(
            words, lambda word, pos: F.when(word.isin(anchors), pos)
        )
        return bind(F.array_compact(anchor_positions), scan_anchors)

    scan_result = F.explode(F.array(bind(_words(F.col("text")), scan_words))).alias(
        "found"
    )
    return keyed_texts(documents).select("row", scan_result).select("row", "found.*")


def _match_licenses(hits_df: DataFrame, min_score: float, slop: int) -> DataFrame:
    """Group postings by implied notice start and return each row's best score per license."""
    notice_start = F.col("at") - F.col("offset")
    weights = F.sort_array(F.collect_set(F.struct("offset", "weight"))).weight
    matches_df = (
        hits_df.withColumn(
            "origin", F.explode(F.sequence(notice_start, notice_start + slop))
        )
        .groupBy("row", "notice", "label", "n_phrases", "origin")
        .agg(
            F.round(F.aggregate(weights, F.lit(0.0), lambda acc, x: acc + x), 6).alias(
                "score"
            ),
            F.size(F.collect_set(F.when(F.col("is_phrase"), F.col("term")))).alias(
                "n_found"
            ),
        )
        .filter(
            (F.col("n_found") == F.col("n_phrases")) & (F.col("score") >= min_score)
        )
    )
    best_scores_df = matches_df.groupBy("row", "label").agg(
        F.max("score").alias("score")
    )
    licenses = F.sort_array(F.collect_list(F.struct("label", "score")))
    return best_scores_df.groupBy("row").agg(licenses.alias("licenses"))
