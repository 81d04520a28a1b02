"""Exact token counting that skips BPE merges for pre-tokens known to encode to a single token."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trendmart.llm.documents import get_id_column, get_text_column
from trendmart.llm.text.chunks import sum_segments, iter_text_chunks
from trendmart.llm.tokens.encoder import Encoder
from trendmart.llm.tokens.vocabulary import load_vocabulary

_COUNTS_SCHEMA = (
    "doc_id long, n_bytes long, n_tokens long, n_pretokens long, n_whole long"
)


def count_tokens(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens``, ``n_pretokens`` and ``n_whole`` for each document.

    ``n_whole`` is the number of single-token pre-tokens, which are counted without BPE merges.

    Runs in one pass without a shuffle and returns one row per input row, including null or duplicate ids. Null
    text is treated as empty and has no tokens. Texts are never truncated, and each special token counts as one.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(
        load_vocabulary(tokenizer_file)
    )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        for chunk, texts in iter_text_chunks(batches):
            encoded = encoder.encode(texts)
            token_counts = encoded.tokens_per_pretoken()
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_bytes": [len(text) for text in texts],
                    "n_tokens": sum_segments(token_counts, encoded.offsets),
                    "n_pretokens": np.diff(encoded.offsets),
                    "n_whole": sum_segments(token_counts == 1, encoded.offsets),
                }
            )

    return documents.select(
        get_id_column(documents), get_text_column(documents)
    ).mapInArrow(count_partition, _COUNTS_SCHEMA)
