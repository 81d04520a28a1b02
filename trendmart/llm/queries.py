"""Queries that run the corpus operators on full tables with production settings, given ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``benchmark`` and ``embeddings`` as ``NAME.parquet``. Large outputs are reported
as digests so that runs are cheap to compare. ``sql/`` contains DuckDB SQL equivalents for some of the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.llm.chat import CHATML, format_conversations, extract_loss_text
from trendmart.llm.contamination.overlap import find_overlap
from trendmart.llm.duplicates.groups import find_near_duplicates
from trendmart.llm.licences.scan import scan_licences
from trendmart.llm.licences.templates import BASE_PHRASES, NOTICES
from trendmart.llm.privacy.entities import PII_RECOGNISERS
from trendmart.llm.privacy.sanitiser import find_private_spans
from trendmart.llm.quality.classifier import fit_classifier
from trendmart.llm.search.neighbours import ImpactIndex, to_fixed_point
from trendmart.llm.tokens.counts import count_tokens
from trendmart.llm.tokens.packing import pack_sequences, explode_pieces
from trendmart.llm.tokens.store import read_token_store, write_token_store
from trendmart.runtime import new_scratch_folder

TOKEN_LIMIT = 1024
QUERY_SAMPLE_INTERVAL = 100


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a 1024-token context window."""
    counts = count_tokens(read_table(spark, data_dir, "documents"))
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_pretokens", "n_whole"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark and the items it matches."""
    overlap = find_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        _count(F.col("item_ids")).alias("n_items"),
        F.sha2(
            _concat_sorted_distinct(F.col("item_ids").cast("array<string>")), 256
        ).alias("items_sha256"),
        "contaminated",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store in the scratch folder, then read it back and summarise each document."""
    path = new_scratch_folder(spark, "tokens")
    write_token_store(read_table(spark, data_dir, "documents"), path)
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.8."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns parsed back from the output and the text selected by the loss mask.

    SHA-256 digests cannot be combined across parts, so unlike formatting, this collects each conversation into one row.
    """
    parsed_turns = CHATML.parse(F.col("formatted"))
    parsed_part = F.struct(
        "part",
        F.transform(
            parsed_turns,
            lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n")),
        ).alias("turns"),
        F.array_join(
            extract_loss_text(F.col("formatted"), F.col("loss_spans")), ""
        ).alias("loss"),
    )
    parts = format_conversations(turns).select(
        "conv_id", parsed_part.alias("read"), F.length("formatted").alias("chars")
    )
    conversations = parts.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("read")).alias("read"),
        F.sum("chars").alias("formatted_chars"),
    )
    all_turns = F.flatten("read.turns")
    loss_text = F.array_join("read.loss", "")
    return conversations.select(
        "conv_id",
        _count(all_turns).alias("n_turns"),
        F.sha2(F.array_join(all_turns, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences, its best match score, and where the three base phrases occur."""
    scanned = scan_licences(
        read_table(spark, data_dir, "documents"), BASE_PHRASES + NOTICES
    )
    base_notices = F.filter(
        "notices", lambda notice: notice.template < len(BASE_PHRASES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        _count(base_notices).alias("n_base"),
        F.array_min(base_notices.word).alias("first_word"),
        F.array_max(base_notices.word).alias("last_word"),
        _concat_sorted_distinct(base_notices.label).alias("base_labels"),
        _concat_sorted_distinct(F.col("notices.label")).alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier fitted to the same unlabelled documents."""
    documents = read_table(spark, data_dir, "documents")
    return fit_classifier(documents).score(documents)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII counts by kind, all spans as ``kind:start:end``, and the sanitised text.

    Revealing terms are redacted in every document, since they can identify an entity even where it is not mentioned.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [recogniser.kind for recogniser in PII_RECOGNISERS]
    documents = read_table(spark, data_dir, "documents")
    sanitised = find_private_spans(documents, everywhere=True).withColumnRenamed(
        "spans", "found"
    )
    return sanitised.select(
        "doc_id",
        *(_count(filter_spans(kind)).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
        "text",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, and report each piece's position and token id checksum."""
    return explode_pieces(
        pack_sequences(read_table(spark, data_dir, "documents"))
    ).drop("ids")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by fixed-point inner product, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", to_fixed_point(F.col("embedding")).alias("vector")
    )
    return ImpactIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def _count(array: Column) -> Column:
    return F.size(array).cast("long")


def _concat_sorted_distinct(strings: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(strings)), ",")
