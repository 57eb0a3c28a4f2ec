"""Integration tests checking that each pipeline stage's output is reflected in the packed sequences."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.brute_force import token_ids
from tests.llm.corpus import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)

ITEM = generate_text(1, 30)
PASSAGE = generate_text(2, 300, 5)
ARTICLE = generate_text(3, 300)

ROWS = [
    (1, PASSAGE),
    (2, ARTICLE),
    (3, f"{generate_text(4, 100, 10)}\n{PASSAGE}"),
    (4, "too short"),
    (5, "again and " * 50),
    (6, PASSAGE),
    (7, replace_words(ARTICLE, 1, 2)),
    (8, f"{generate_text(5, 100)} {replace_words(ITEM, 2, 2)}"),
    *make_edge_case_rows(),
]


def write_documents_folder(spark, output_dir, rows) -> str:
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs.write.parquet(str(output_dir / "documents.parquet"))
    documents(spark, [(1, ITEM)], "item_id").write.parquet(
        str(output_dir / "benchmark.parquet")
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    return write_documents_folder(spark, tmp_path_factory.mktemp("corpus"), ROWS)


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("quality_rules", [4, 5, 900, 901, 902, 903, None, -7]),
        ("line_dedup", [6, None]),
        ("near_dedup", [6, 7, 904, None]),
        ("decontamination", [8]),
    ],
)
def test_filter_stage_drops_expected_rows_from_raw_input(
    spark, corpus_dir, name, dropped
):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir)
    output_rows = result.collect()
    assert result.dtypes == docs.dtypes and all(
        row.n_chars == len(row.text) for row in output_rows if row.text
    )
    assert Counter(row.doc_id for row in output_rows) + Counter(dropped) == Counter(
        doc_id for doc_id, _ in ROWS
    )


def test_pipeline_end_to_end(spark, corpus_dir):
    output_tokens = dict(
        corpus_pipeline.run(spark, corpus_dir).groupBy("doc_id").sum("length").collect()
    )
    input_tokens = {
        doc_id: len(token_ids("byte_bpe_50k.json", text)) + 1 for doc_id, text in ROWS
    }
    assert output_tokens.keys() == {1, 2, 3, 904, None, 2**62}
    assert (
        all(output_tokens[doc_id] == input_tokens[doc_id] for doc_id in (1, 2, 2**62))
        and output_tokens[3] < input_tokens[3] / 2
    )


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_documents_folder(spark, tmp_path, [])
    ).isEmpty()
