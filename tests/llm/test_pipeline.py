"""End-to-end pipeline tests on a corpus with an injected case for each stage. All texts and addresses are synthetic."""

import os
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    words,
)
from trendmart.llm.tokens.vocabulary import DEFAULT_FILE

QUESTION = generate_prose("question", 30)
CLEAN_ROWS = [
    (doc_id, generate_prose(doc_id, 100 + doc_id)) for doc_id in range(150)
] + [(None, generate_prose("no id", 5000))]
LOW_QUALITY_ROWS = [
    (200 + seed, " ".join(f"{word}###" for word in words(seed, 80)))
    for seed in range(20)
]
INJECTED_ROWS = [
    (300, None),
    (301, CLEAN_ROWS[1][1]),
    (302, CLEAN_ROWS[2][1] + " More."),
    (303, f"{generate_prose(303)} {QUESTION}"),
    CLEAN_ROWS[3],
]
PII_ROW = (304, f"{generate_prose(304)} Ask anna@mail.test for it.")


def write_tables(spark, output_dir, rows):
    corpus_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    corpus_df.write.parquet(f"{output_dir}/documents.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return corpus_df.dtypes


@pytest.fixture
def stage_inputs(monkeypatch):
    """Capture each stage's input DataFrame, keyed by stage name."""
    inputs_by_stage = {}

    def wrap_stage(name, stage):
        return name, lambda spark, docs, sf_dir: stage(
            spark, inputs_by_stage.setdefault(name, docs), sf_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    return inputs_by_stage


def test_sequences_contain_only_clean_texts(spark, tmp_path, stage_inputs):
    rows = [*CLEAN_ROWS, *LOW_QUALITY_ROWS, *INJECTED_ROWS, PII_ROW]
    input_dtypes = write_tables(spark, tmp_path, rows)
    token_ids_by_doc = defaultdict(list)
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect():
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert texts == dict(CLEAN_ROWS) | {
        304: f"{generate_prose(304)} Ask [EMAIL] for it."
    }
    assert [len(rows) - docs.count() for docs in stage_inputs.values()] == [
        0,
        21,
        24,
        25,
        25,
    ]
    assert all(docs.dtypes == input_dtypes for docs in stage_inputs.values())
    assert stage_inputs["packing"].filter("n_chars != length(text)").count() == 0


def test_empty_input_returns_no_sequences(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.fixture
def on_odd_rows(spark, tmp_path):
    """Return a function that runs a single stage on uncleaned edge-case rows with null ``n_chars`` and ``source``."""
    write_tables(spark, tmp_path, EDGE_CASE_ROWS)
    null_columns = {
        "n_chars": F.lit(None).cast("long"),
        "source": F.lit(None).cast("string"),
    }
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").withColumns(null_columns)
    return lambda name: dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))


def test_quality_stage_drops_blank_texts_and_keeps_prose_regardless_of_id(on_odd_rows):
    retained_ids = [
        doc_id for doc_id, *_ in collect_sorted_rows(on_odd_rows("quality"))
    ]
    assert [
        retained_ids.count(doc_id)
        for doc_id in (9001, 9002, 9003, None, 9006, 9008, 9009)
    ] == [0, 0, 0, 1, 1, 2, 2]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("near_duplicates", set(EDGE_CASE_ROWS)),
        ("decontamination", EDGE_CASE_ROWS),
        ("personal_data", EDGE_CASE_ROWS),
    ],
)
def test_intermediate_stages_pass_through_edge_case_rows(on_odd_rows, name, kept):
    assert_rows_equal(
        on_odd_rows(name), [(*row, *CONFLICTING_COLUMNS, None, None) for row in kept]
    )


def test_packing_stage_packs_every_edge_case_row(on_odd_rows):
    first_pieces = collect_sorted_rows(
        on_odd_rows("packing").filter("piece = 0").select("doc_id", "length")
    )
    assert len(first_pieces) == len(EDGE_CASE_ROWS) and {(9001, 1), (9002, 1)} <= set(
        first_pieces
    )
