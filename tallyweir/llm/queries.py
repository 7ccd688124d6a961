"""Reports that run the corpus operators on a directory of tables, with long values hashed.

``root`` contains ``documents``, ``pages``, ``benchmark`` and ``labels`` as ``<name>.parquet``.
"""

from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.llm import (
    bpe,
    decontamination,
    licenses,
    line_templates,
    near_duplicates,
    personal_data,
    quality_ranker,
    quality_rules,
    token_records,
    url_filter,
)
from tallyweir.llm.pieces import read_tokenizer
from tallyweir.llm.url_filter import ALLOW, BLOCK, Rule
from tallyweir.storage.files import join_path
from tallyweir.storage.scratch import scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
# License names for which every mention is counted, mapped to their labels.
LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(root, f"{name}.parquet"))


def get_reference_sql(query: Callable) -> str | None:
    """Return a report's reference DuckDB SQL over views of the tables, or None if it has none."""
    sql_file = resources.files(__package__) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text("utf-8") if sql_file.is_file() else None


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Remove lines whose templates recur across documents."""
    cleaned = line_templates.remove_recurring_lines(
        read_table(spark, root, "documents")
    )
    return cleaned.select(
        "doc_id", "text", _count("dropped_lines").alias("n_dropped_lines")
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of those marked ``certain``."""

    def format_spans(spans: Column) -> Column:
        return _join_with_commas(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        )

    def count_spans(kind: str) -> Column:
        return _count(F.filter(certain_spans, lambda span: span.kind == kind)).alias(
            f"n_{kind}"
        )

    certain_spans = F.filter("spans", lambda span: span.certain)
    return personal_data.find_personal_data(
        read_table(spark, root, "documents")
    ).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_record_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as binary token records, then read back and summarize each record."""
    folder = scratch_folder(spark)
    documents = read_table(spark, root, "documents")
    token_records.write_records(
        documents, folder, read_tokenizer(BYTE_TOKENIZER), END_OF_DOCUMENT
    )
    index = token_records.sort_by_file_order(token_records.read_index(spark, folder))
    return token_records.read_records(index, folder, packed=True).select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4 AS n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group near-duplicate documents by word bigrams and flag the one retained in each group."""
    bigram_config = near_duplicates.Similarity(shingle_words=2, percent=80)
    documents = read_table(spark, root, "documents")
    groups = near_duplicates.near_duplicate_groups(documents, bigram_config)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Report each document's matching benchmark items and the number of overlapping words."""
    overlaps = decontamination.find_contamination(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    )
    n_hit = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda n, span: n + span.end - span.start
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return overlaps.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        _count("item_ids").alias("n_items"),
        F.sha2(_join_with_commas(item_ids), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on a URL rule or its path template."""
    return url_filter.classify_urls(read_table(spark, root, "pages"), URL_RULES)


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    documents = read_table(spark, root, "documents")
    return bpe.encode(
        documents, read_tokenizer(WORD_TOKENIZER), round_trip=True
    ).select(
        "doc_id",
        _count("ids").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Report each document's metrics, failed rules, and minimal and standard policy results."""
    metrics_df = quality_rules.compute_quality_metrics(
        read_table(spark, root, "documents")
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return metrics_df.select(
        *leading_cols,
        (~quality_rules.MINIMAL.passes(F.col("failure_bits"))).alias("base_failed"),
        quality_rules.STANDARD.passes(F.col("failure_bits")).alias("kept"),
        *(name for name in metrics_df.columns if name not in leading_cols),
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score the quality of each document, holding out 20% of the labels from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)
    )
    labels = read_table(spark, root, "labels").filter(~held_out)
    labels = labels.select("doc_id", (F.col("quality") == 1).alias("is_good"))
    documents = read_table(spark, root, "documents")
    return quality_ranker.rank_by_labels(documents, labels, score_at_cut=0.3).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.col("keep").cast("int").alias("predicted"),
    )


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Report each document's licenses and where it mentions any of ``LICENSE_NAMES``."""
    label_map = F.map_from_arrays(
        F.lit(list(LICENSE_NAMES)), F.lit(list(LICENSE_NAMES.values()))
    )
    scanned = licenses.scan_licenses(read_table(spark, root, "documents"))
    mentions = F.filter("phrases", lambda match: match.phrase.isin(*LICENSE_NAMES))
    mention_labels = F.array_distinct(
        F.transform("named", lambda match: label_map[match.phrase])
    )
    return scanned.withColumn("named", mentions).select(
        "doc_id",
        "n_words",
        _count("named").alias("n_base"),
        F.array_min("named.start").alias("first_word"),
        F.array_max("named.start").alias("last_word"),
        _join_with_commas(F.sort_array(mention_labels)).alias("base_labels"),
        _join_with_commas(F.col("licenses.label")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


REPORTS = (
    quality_ledger,
    quality_scores,
    line_dedup,
    near_duplicate_groups,
    benchmark_overlap,
    personal_data_spans,
    license_labels,
    url_verdicts,
    bpe_round_trip,
    token_record_files,
)


def _count(values: Column | str) -> Column:
    return F.size(values).cast("long")


def _join_with_commas(values: Column) -> Column:
    return F.concat_ws(",", values)
