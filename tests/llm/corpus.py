"""Builders for small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string()},
}
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "measured",
    "spans",
    "host",
    "segments",
    "node",
    "score",
    "n_words",
)

# Edge cases for tokenisation, case folding and normalisation.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "ÀÉ İstanbul ΟΔΟΣ Straße \u212a ﬁne e\u0301 \u0301 한글 \u1100\u1161 漢字。😀👍🏽",
    "no\u00a0break \u00a0 wide\u3000 \u2003gap\u0085 next\u2028line \x1c\x1f \x00 nul",
    "It's we'll I'M 'tis don't... e.g., a.b!? 3.14 1,000 ² ½",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext| \n\n  end  ",
    "a" * 3000,
]

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def make_text(count, seed):
    return " ".join(words(count, seed))


def replace_words(text, num_edits, seed):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index, word in zip(
        random.Random(seed).sample(range(len(tokens)), num_edits),
        words(num_edits, seed),
    ):
        tokens[index] = word
    return " ".join(tokens)


def make_arrow_table(name, rows, extra=()):
    columns = {
        column: pa.array([row[i] for row in rows], data_type)
        for i, (column, data_type) in enumerate(SCHEMAS[name].items())
    }
    return pa.table(
        columns | {c: pa.array([c] * len(rows), pa.string()) for c in extra}
    )


def make_df(spark, rows, name="documents", extra=()):
    return spark.createDataFrame(make_arrow_table(name, list(rows), extra)).coalesce(2)


def make_df_with_ids(spark, texts, name="documents"):
    return make_df(spark, enumerate(texts), name)


def write_tables(folder, extra=(), **tables):
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, []), extra),
            folder / f"{name}.parquet",
        )
    return str(folder)


def collect_by_id(df):
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
