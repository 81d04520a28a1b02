"""Detect benchmark contamination by joining on winnowed fingerprints and extending seeds into exact matches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from trendmart.llm.contamination.sieve import build_bloom_filter, might_contain
from trendmart.llm.contamination.winnowing import Winnowing
from trendmart.llm.documents import (
    ROW_KEY_TYPE,
    row_key,
    get_text_column,
    exclude_by_keys,
)
from trendmart.llm.text.chunks import iter_text_chunks
from trendmart.llm.text.expressions import bind
from trendmart.llm.text.words import ALPHANUMERIC, Words
from trendmart.operators.lookups import Lookup
from trendmart.runtime import pin, materialize_with_metrics

# A seed is a document fingerprint plus the words of all windows around it. ``first`` is the context's word offset.
_SEED_TYPE = pa.struct(
    {
        "fingerprint": pa.int64(),
        "span": pa.int32(),
        "first": pa.int64(),
        "context": pa.string(),
    }
)


def find_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    gram_words: int = 8,
    min_percent: int = 5,
) -> DataFrame:
    """Compute each document's overlap with a benchmark.

    Returns ``doc_id``, ``n_words``, ``n_hit``, the matched ``spans`` as word offsets, sorted ``item_ids`` and
    ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII letters (case-insensitive), digits and
    non-ASCII characters. A window is ``window_words`` consecutive words of an item, or all words of a shorter item.
    A document word matches if it lies in an occurrence of a window. A document is contaminated if it has a match and
    at least ``min_percent`` percent of its words match. The result is exact; ``gram_words`` only affects performance.

    Null texts have no words. Returns one row per input row, even for null or duplicate ids. Duplicate item ids are
    listed once. Items with a null id still produce matches but are omitted from ``item_ids``.
    """
    return _compute_overlap(
        documents, benchmark, window_words, gram_words, min_percent
    ).drop("key")


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    gram_words: int = 8,
    min_percent: int = 5,
) -> DataFrame:
    """Drop the documents that :func:`find_overlap` flags as contaminated, leaving the other rows unchanged."""
    overlap = _compute_overlap(
        documents, benchmark, window_words, gram_words, min_percent
    )
    return exclude_by_keys(documents, overlap.where("contaminated"))


def _compute_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    gram_words: int,
    min_percent: int,
) -> DataFrame:
    windows, metrics = materialize_with_metrics(
        _build_item_windows(benchmark, window_words, gram_words),
        rows=F.count("*"),
        spans=F.collect_set("span"),
    )
    schemes = [
        Winnowing.guaranteeing(span, gram_words) for span in sorted(metrics["spans"])
    ]
    scanned = pin(
        _scan(
            documents,
            schemes,
            build_bloom_filter(windows.select("fingerprint"), metrics["rows"]),
        )
    )
    hits = _extend_seeds(scanned.select("key", F.inline("seeds")), windows)
    hit_ranges = F.transform(
        F.collect_set(F.struct("start", "end")),
        lambda hit: F.sequence(hit.start, hit.end - 1),
    )
    hits_by_key = hits.groupBy("key").agg(
        _sorted_union(hit_ranges).alias("hit"),
        _sorted_union(F.collect_set("item_ids")).alias("item_ids"),
    )
    hit_positions = F.coalesce("hit", F.array())
    n_hit = F.zeroifnull(F.array_size("hit")).cast("long")
    return (
        scanned.select("key", "n_words")
        .join(hits_by_key, "key", "left")
        .select(
            "key",
            "key.doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            bind(hit_positions, _to_contiguous_spans).alias("spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def _build_item_windows(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return every ``window`` of each benchmark item with its length (``span``) and ``fingerprint``."""

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_chunks(batches):
            words = Words.split(texts, ALPHANUMERIC)
            spans = np.minimum(words.counts, window_words)
            for span in np.unique(spans[spans > 0]).tolist():
                starts = words.gram_starts(span)
                item_indices = np.searchsorted(words.offsets, starts, "right") - 1
                starts, item_indices = (
                    starts[spans[item_indices] == span],
                    item_indices[spans[item_indices] == span],
                )
                _, fingerprints = Winnowing.guaranteeing(span, gram_words).choose(
                    words.hashes
                )
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(item_indices),
                        "span": np.full(len(starts), span, np.int32),
                        "fingerprint": fingerprints[starts].view(np.int64),
                        "window": [
                            words.phrase(start, start + span)
                            for start in starts.tolist()
                        ],
                    }
                )

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    items = benchmark.select("item_id", get_text_column(benchmark))
    return items.mapInArrow(
        fingerprint_batches,
        f"item_id {id_type}, span int, fingerprint long, window string",
    )


def _scan(
    documents: DataFrame, schemes: Sequence[Winnowing], bloom_filter: np.ndarray
) -> DataFrame:
    """Scan the corpus once, returning each row's ``key``, ``n_words`` and the ``seeds`` that pass the Bloom filter."""
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(bloom_filter)

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_chunks(batches):
            words = Words.split(texts, ALPHANUMERIC)
            seeds = [[] for _ in texts]
            for scheme in schemes:
                for text_index, seed in _generate_seeds(
                    words, scheme, broadcast_filter.value
                ):
                    seeds[text_index].append(seed)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_words": words.counts,
                    "seeds": pa.array(seeds, pa.list_(_SEED_TYPE)),
                }
            )

    schema = f"key {ROW_KEY_TYPE}, n_words long, seeds array<{from_arrow_type(_SEED_TYPE).simpleString()}>"
    return documents.select(row_key(documents), get_text_column(documents)).mapInArrow(
        scan_batches, schema
    )


def _generate_seeds(
    words: Words, scheme: Winnowing, bloom_filter: np.ndarray
) -> Iterator[tuple[int, tuple]]:
    positions, fingerprints = scheme.choose(words.hashes)
    window_starts = words.gram_starts(scheme.span)
    window_starts = window_starts[np.diff(positions[window_starts], prepend=-1) > 0]
    window_starts = window_starts[
        might_contain(bloom_filter, fingerprints[window_starts])
    ]
    positions = positions[window_starts]
    text_indices = np.searchsorted(words.offsets, window_starts, "right") - 1
    ends = np.minimum(positions + scheme.span, words.offsets[text_indices + 1])
    # The context runs from the first window that selected the fingerprint through the last one that could,
    # which starts at the fingerprint's own position.
    for text_index, start, end in zip(
        text_indices.tolist(), window_starts.tolist(), ends.tolist()
    ):
        fingerprint = fingerprints[start].view(np.int64)
        yield text_index, (
            fingerprint,
            scheme.span,
            start - words.offsets[text_index],
            words.phrase(start, end),
        )


def _extend_seeds(seeds: DataFrame, windows: DataFrame) -> DataFrame:
    """Join seeds on fingerprint, expand each into its surrounding windows, and keep the exact matches.

    Both joins match at most one lookup row per input row, however many items share a phrase.
    """
    fingerprints = Lookup.pin(windows.select("fingerprint").distinct())
    matched_seeds = fingerprints.attach_to(
        seeds, ["fingerprint"], spread_by=["key"], how="left_semi"
    )
    candidate_windows = (
        matched_seeds.withColumn("context", F.split("context", " "))
        .withColumn(
            "shift", F.explode(F.sequence(F.lit(0), F.size("context") - F.col("span")))
        )
        .select(
            "key",
            "fingerprint",
            F.array_join(
                F.slice("context", F.col("shift") + 1, F.col("span")), " "
            ).alias("window"),
            (F.col("first") + F.col("shift")).alias("start"),
            (F.col("first") + F.col("shift") + F.col("span")).alias("end"),
        )
    )
    item_ids = windows.groupBy("fingerprint", "window").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return Lookup.pin(item_ids).attach_to(
        candidate_windows, ["fingerprint", "window"], spread_by=["key"]
    )


def _sorted_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(arrays)))


def _to_contiguous_spans(places: Column) -> Column:
    span_starts = F.filter(
        places, lambda position, i: ~F.get(places, i - 1).eqNullSafe(position - 1)
    )
    span_ends = F.filter(
        places, lambda position, i: ~F.get(places, i + 1).eqNullSafe(position + 1)
    )
    return F.zip_with(
        span_starts,
        span_ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("end")),
    )
