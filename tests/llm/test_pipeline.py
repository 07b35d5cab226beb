import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_prose,
    replace_random_words,
)

# Fake credential for testing.
TOKEN = "3f9a1c7be2d04856a9c1e7f30b6d2a84c5e91f07"


def write_tables(directory, docs, benchmark) -> str:
    docs.withColumn("source", lit(None).cast("string")).write.parquet(
        str(directory / "documents.parquet")
    )
    benchmark.write.parquet(str(directory / "benchmark.parquet"))
    return str(directory)


def test_pipeline_applies_every_stage(spark, frame, ids_of, tmp_path):
    rng = random.Random(1)
    clean, original, article_body, secret_context, benchmark_item = (
        generate_prose(rng, size) for size in (90, 900, 80, 70, 25)
    )
    rows = [
        (1, clean),
        (2, " | ".join(clean.split())),
        (3, f"{article_body}\nAll rights reserved."),
        (4, original),
        (5, original),
        (6, replace_random_words(rng, original, 3)),
        (7, f"{generate_prose(rng, 60)} {benchmark_item}"),
        (8, f'{secret_context} token = "{TOKEN}".'),
    ]
    edge_case_rows = make_edge_case_rows()
    input_dir = write_tables(
        tmp_path,
        documents(spark, rows + edge_case_rows),
        frame("item_id bigint, text string", [(0, benchmark_item)]),
    )

    packed = {}
    for piece in corpus_pipeline.run(spark, input_dir).orderBy("start").collect():
        packed.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    expected = {
        1: clean,
        3: article_body,
        4: original,
        8: f'{secret_context} token = "[SECRET]".',
    }
    for doc_id in (None, 9004, 9005, 9006, 9007):
        expected[doc_id] = min(
            text for row_id, text in edge_case_rows if row_id == doc_id and text
        )
    assert packed == {doc_id: ids_of(text) for doc_id, text in expected.items()}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, frame, tmp_path, name, stage):
    docs = documents(spark, [])
    result = stage(
        spark, docs, write_tables(tmp_path, docs, frame("item_id bigint, text string"))
    )
    assert result.isEmpty() and (name == "packing" or result.dtypes == docs.dtypes)
