import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallyweir.llm.pieces import read_tokenizer
from tallyweir.llm.queries import WORD_TOKENIZER
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMNS,
    collect_by_id,
    replace_words,
    make_df,
    make_text,
    write_tables,
)


def test_pipeline_applies_every_stage(spark, tmp_path):
    footer = "\nShare this page with a friend"
    question = make_text(15, "question")
    clean_texts = {n: make_text(150, n) for n in range(6)}
    documents = [(n, text + footer) for n, text in clean_texts.items()]
    documents += [(10, "too short"), (11, None), (12, make_text(80, 12).upper())]
    documents += [
        documents[2],
        (13, clean_texts[3]),
        (14, replace_words(clean_texts[4], 1, "edit")),
    ]
    documents += [(15, f"{make_text(80, 15)} {question}")]
    root = write_tables(
        tmp_path, CONFLICTING_COLUMNS, documents=documents, benchmark=[(1, question)]
    )

    encoded = collect_by_id(corpus_pipeline.run(spark, root))
    tokenizer = Tokenizer.from_str(read_tokenizer(WORD_TOKENIZER))
    expected = clean_texts | {0: clean_texts[0] + footer}
    assert {n: row.ids for n, row in encoded.items()} == {
        n: tokenizer.encode(text).ids for n, text in expected.items()
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).count() == 0


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_cases_and_preserves_schema(spark, tmp_path, name, stage):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, make_text(20_000, 1))]
    documents = make_df(spark, rows, extra=CONFLICTING_COLUMNS).withColumn(
        "n_chars", F.length("text")
    )
    result = stage(spark, documents, write_tables(tmp_path))
    assert result.dtypes == documents.dtypes
    expected = (
        documents.filter("doc_id IS NULL") if name == "quality_rules" else documents
    )
    assert collect_by_id(result) == collect_by_id(expected)
