"""Corpus preprocessing pipeline: filter, clean, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and
``benchmark`` tables. All stages except the last preserve the columns of ``docs``. Each stage is
checkpointed to Parquet before the next starts, so losing an executor recomputes at most part of
one stage. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.llm import (
    bpe,
    decontamination,
    line_templates,
    near_duplicates,
    quality_rules,
)
from tallyweir.llm.pieces import read_tokenizer
from tallyweir.llm.queries import WORD_TOKENIZER, read_table
from tallyweir.storage.files import HadoopFileSystem
from tallyweir.storage.scratch import scratch_folder, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty texts."""
    return quality_rules.keep_passing(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines and drop documents that contain only those lines.

    Null and empty texts are kept. ``n_chars`` is recomputed if the column exists.
    """
    cleaned = line_templates.strip_recurring_lines(docs)
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        return cleaned.withColumn("n_chars", F.length("text").cast(n_chars_type))
    return cleaned


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity. Texts with no words are kept."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids``, ``decoded`` text and ``n_tokens`` (0 for null text)."""
    encoded = bpe.encode(docs, read_tokenizer(WORD_TOKENIZER), round_trip=True)
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, cleaning up intermediate data after each is written."""
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for _, stage in STAGES:
        output_dir = scratch_folder(spark)
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.mode("append").parquet(output_dir)
        if previous_dir:
            HadoopFileSystem(spark, previous_dir).remove(previous_dir)
        docs = spark.read.schema(result.schema).parquet(output_dir)
        previous_dir = output_dir
    return docs
