"""Shared operator helpers for row keys, word splitting and joining results back to the corpus."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.operators.joins import measured_join
from tallyweir.storage.scratch import Saved

WHITE_SPACE = " \t\n\v\f\r"

# Conservative size estimate for a broadcast row containing a key and a few numeric columns.
_KEYED_ROW_BYTES = 96


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def row_key() -> Column:
    """Build a composite key that distinguishes rows with a null or duplicate ``doc_id``.

    Exact duplicate rows share a key.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_or_empty()).alias("text_hash")).alias("row")


def keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.select(row_key(), text_or_empty().alias("text"))


def keyed_documents(documents: DataFrame) -> DataFrame:
    """Add the ``row`` key and nest all columns in a ``document`` struct to avoid name conflicts."""
    return documents.select(row_key(), F.struct("*").alias("document"))


def unpack_with_text(keyed_df: DataFrame, text: Column) -> DataFrame:
    """Restore the original columns from ``keyed_documents`` output, replacing ``text``."""
    updated_document = F.col("document").withField("text", text)
    return keyed_df.select(updated_document.alias("document")).select("document.*")


def join_findings(
    keyed_df: DataFrame, findings: Saved, how: str = "inner"
) -> DataFrame:
    """Join saved findings on ``row``, broadcasting them if small to avoid shuffling the text.

    The ``extra_bytes`` metric must give the total size of any variable-length columns.
    """
    size_bytes = findings.count * _KEYED_ROW_BYTES + (
        findings.figures.get("extra_bytes") or 0
    )
    return measured_join(keyed_df, findings.rows, "row", size_bytes, how=how)


def split_words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return F.array_remove(F.split(text, r"\s+"), "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``.

    Otherwise, an expression referenced inside an array lambda is re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def named_struct(**fields: Column | bool | int | str) -> Column:
    """Build a struct from named columns or literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def share(numerator: Column, denominator: Column) -> Column:
    """Compute a ratio with the denominator clamped to at least 1, so that 0 / 0 returns 0."""
    return numerator / F.greatest(denominator, F.lit(1))


def literal_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Embed a small configuration table in the query plan, so no Python worker is needed."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
