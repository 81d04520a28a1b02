"""Group near-duplicate documents and deduplicate a corpus to one document per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.llm.documents import (
    filter_by_keys,
    row_key,
    get_text_column,
    exclude_by_keys,
)
from trendmart.llm.duplicates.hamming import MultiIndex
from trendmart.llm.duplicates.linking import Linker
from trendmart.llm.duplicates.minhash import build_shingles_df, compute_sketches
from trendmart.operators.lookups import Lookup
from trendmart.runtime import pin, materialize_with_metrics


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    index: MultiIndex | None = None,
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` (true for that id).

    A document's shingles are its distinct runs of ``shingle_words`` words, split on ASCII whitespace with A to Z
    lowercased; a shorter text yields one shingle. Two documents are linked if their Jaccard similarity is at least
    ``min_percent`` percent. Every link is verified on the full sets of 64-bit shingle hashes. With the default
    ``index``, the false negative rate is below one in a million at the threshold, and far lower for more similar pairs.

    Null and blank texts have no shingles and are never linked. Returns one row per input row, even for duplicate
    ids. A row with a null id is kept only if every id in its group is null, in which case ``component_id`` is null.
    """
    return _assign_components(documents, shingle_words, min_percent, index).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("keeper.doc_id").alias("component_id"),
        F.col("key.doc_id").eqNullSafe(F.col("keeper.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    index: MultiIndex | None = None,
) -> DataFrame:
    """Keep exactly one unchanged row per :func:`find_near_duplicates` group, even if that row has exact duplicates."""
    key_counts = (
        _assign_components(documents, shingle_words, min_percent, index)
        .groupBy("key", "keeper")
        .count()
    )
    is_representative = F.col("key") == F.col("keeper")
    duplicates, metrics = materialize_with_metrics(
        key_counts.filter(~is_representative | (F.col("count") > 1)),
        repeated=F.count_if(is_representative),
    )
    unique_docs = exclude_by_keys(documents, duplicates)
    if not metrics["repeated"]:
        return unique_docs
    return unique_docs.union(
        filter_by_keys(documents, duplicates.filter(is_representative)).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, min_percent: int, index: MultiIndex | None
) -> DataFrame:
    """Return each row's ``key``, shingle set ``size``, and the key of its group's representative (``keeper``)."""
    index = index or MultiIndex.for_similarity(min_percent)
    texts = documents.select(row_key(documents), get_text_column(documents))
    sketches = pin(compute_sketches(texts, shingle_words, index.symbols, index.bits))
    nodes = pin(_deduplicate_sketches(sketches))
    roots = _link_candidate_nodes(texts, nodes, shingle_words, min_percent, index)
    representatives = Lookup.pin(_select_representatives(nodes, roots))
    assignments = representatives.attach_to(
        sketches.drop("signature"), ["digest"], spread_by=["key"], how="left"
    )
    return assignments.select(
        "key", "size", F.coalesce("keeper", "key").alias("keeper")
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Collapse documents with identical shingle sets into one ``node``, aggregating before the shuffle.

    ``first`` is a sort key that orders documents by id, nulls last.
    """
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("no_id"), "key").alias(
        "first"
    )
    by_digest = sketches.filter("size > 0").groupBy("digest")
    deduped = by_digest.agg(
        F.min(F.struct(sort_key, "size", "signature")).alias("set"),
        F.count("*").alias("copies"),
    )
    return deduped.select(
        F.monotonically_increasing_id().alias("node"), "digest", "copies", "set.*"
    )


def _link_candidate_nodes(
    texts: DataFrame,
    nodes: DataFrame,
    shingle_words: int,
    min_percent: int,
    index: MultiIndex,
) -> DataFrame:
    """Re-read the texts of nodes in shared buckets to build their full shingle sets, then link the similar ones.

    Among many near-duplicates, the node with the most bucket collisions (``centrality``) is treated as the original.
    """
    postings, hot_buckets = index.shared_postings(nodes)
    candidates = pin(
        nodes.join(
            postings.groupBy("node").agg(F.sum("count").alias("centrality")), "node"
        )
    )
    metadata = Lookup.pin(
        candidates.select("first.key", "node", "size", "centrality")
    ).hinted()
    shingle_sets = pin(
        build_shingles_df(
            texts.join(metadata, "key").dropDuplicates(["key"]).select("node", "text"),
            shingle_words,
        )
    )
    linker = Linker(
        index,
        Lookup.pin(candidates.select("node", "signature")),
        shingle_sets,
        min_percent,
    )
    return linker.groups(postings.join(metadata, "node"), hot_buckets)


def _select_representatives(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each ``digest`` in a multi-document group to that group's representative (``keeper``)."""
    members = nodes.join(roots, "node", "left").select(
        "digest", "copies", "first", F.coalesce("root", "node").alias("root")
    )
    groups = members.groupBy("root").agg(
        F.min("first").key.alias("keeper"), F.sum("copies").alias("documents")
    )
    duplicate_groups = Lookup.pin(groups.filter("documents > 1").drop("documents"))
    return duplicate_groups.attach_to(members, ["root"], spread_by=["digest"]).select(
        "digest", "keeper"
    )
