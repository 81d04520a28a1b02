"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` contains
``documents.parquet`` and ``benchmark.parquet``. Every stage except the last preserves the input columns.

All stages process texts of any length without truncation and return empty output for empty input. Each row is
evaluated on its own text, even if its id is null or duplicated. Extra columns may have any name and contain nulls;
they do not affect processing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendmart.llm.contamination.overlap import decontaminate
from trendmart.llm.duplicates.groups import drop_near_duplicates
from trendmart.llm.privacy.sanitiser import sanitise
from trendmart.llm.quality.classifier import fit_classifier
from trendmart.llm.queries import read_table
from trendmart.llm.tokens.packing import pack_sequences, explode_pieces
from trendmart.runtime import new_scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the documents and drop those it rejects.

    Null and blank texts are dropped. Duplicate rows get the same result, and a row scoring exactly at the threshold
    is kept.
    """
    return fit_classifier(docs).keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates (five-word shingles, 80% similarity), keeping one row per group with the smallest id.

    Null ids sort last, and ties are broken by a hash of the text. Null and blank texts never match as near duplicates.
    Rows with the same id and text are deduplicated to one row.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by 13-word n-grams from the benchmark.

    Null and blank texts are kept, as are all documents if the benchmark is empty. Duplicate rows get the same result.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it. All rows are kept, and ``n_chars`` is updated where the text changes.

    Texts without PII, including null and blank ones, are unchanged. Duplicate rows are masked identically.
    """
    return sanitise(docs, length_column="n_chars")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences and return each piece with its position and token ``ids``.

    A null or empty text yields only the end-of-text token, a long text is split into pieces, and each duplicate row
    is packed separately.
    """
    return explode_pieces(pack_sequences(docs))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("personal_data", hide_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, writing each result to the shared scratch directory for the next stage to read."""
    scratch_dir = new_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{scratch_dir}/{stage_name}")
        docs = spark.read.schema(result_df.schema).parquet(
            f"{scratch_dir}/{stage_name}"
        )
    return docs
