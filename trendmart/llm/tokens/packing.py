"""Best-fit packing of documents into training sequences of bounded length, without unnecessary document splits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trendmart.llm.documents import get_id_column, get_text_column
from trendmart.llm.tokens.bins import pack_best_fit, sort_batches_descending
from trendmart.llm.tokens.encoder import _BYTE_TO_CODE_POINT, Encoder
from trendmart.llm.tokens.vocabulary import load_vocabulary

_PIECE_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "offset": pa.int64(),
    }
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)

_SEQUENCES_PER_PARTITION = 2**32
_IDS_PER_BATCH = 2**20


class _Piece(NamedTuple):
    doc_id: int | None
    piece: int
    start: int
    length: int
    ids: bytes


def pack_sequences(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = 2048,
    end_id: int = 0,
    open_sequences: int = 2048,
    lookahead: int = 2048,
) -> DataFrame:
    """Pack documents into rows of ``sequence_id``, ``n_tokens``, ``ids`` (little-endian uint32) and ``pieces``.

    Each document is encoded and terminated with ``end_id``; null text is treated as empty. Only documents longer
    than ``max_tokens`` are split, with every piece full-length except possibly the first. Each piece records its
    ``doc_id``, index (``piece``), ``start`` in the document, ``length`` and ``offset`` in the sequence. All rows
    are packed, including those with null or duplicate ids.

    Each partition is streamed through at most ``open_sequences`` open bins, so there is no shuffle and memory use
    is bounded. Each batch of ``lookahead`` pieces is packed longest first; a value of 1 keeps arrival order. Rows
    are sorted within each partition first so that task retries produce the same sequences.
    """
    if min(max_tokens, open_sequences, lookahead) < 1:
        raise ValueError("max_tokens, open_sequences and lookahead must be positive.")
    vocabulary = documents.sparkSession.sparkContext.broadcast(
        load_vocabulary(tokenizer_file)
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = Encoder(vocabulary.value).documents(batches, end_id)
        pieces = (
            (piece.length, piece)
            for doc_id, ids in encoded
            for piece in _split_document(doc_id, ids, max_tokens)
        )
        first_id = TaskContext.get().partitionId() * _SEQUENCES_PER_PARTITION
        sequences = enumerate(
            pack_best_fit(
                sort_batches_descending(pieces, lookahead), max_tokens, open_sequences
            ),
            first_id,
        )
        while rows := [
            _build_sequence_row(*sequence)
            for sequence in islice(sequences, _IDS_PER_BATCH // max_tokens + 1)
        ]:
            yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)

    sorted_df = documents.select(
        get_id_column(documents), get_text_column(documents)
    ).sortWithinPartitions("doc_id", "text")
    return sorted_df.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode the output of :func:`pack_sequences` into one row per piece, with its token ``ids`` and their CRC-32."""
    ids = F.substring(
        "ids",
        _BYTE_TO_CODE_POINT.itemsize * F.col("offset") + 1,
        _BYTE_TO_CODE_POINT.itemsize * F.col("length"),
    )
    return sequences.select("sequence_id", "ids", F.inline("pieces")).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32(ids).alias("ids_crc32"),
        "sequence_id",
        "offset",
        ids.alias("ids"),
    )


def _split_document(
    doc_id: int | None, ids: np.ndarray, max_tokens: int
) -> Iterator[_Piece]:
    ends = range(len(ids) % max_tokens or max_tokens, len(ids) + 1, max_tokens)
    for index, (start, end) in enumerate(pairwise([0, *ends])):
        yield _Piece(doc_id, index, start, end - start, ids[start:end].tobytes())


def _build_sequence_row(sequence_id: int, pieces: list[_Piece]) -> dict:
    offsets = list(accumulate((piece.length for piece in pieces), initial=0))
    return {
        "sequence_id": sequence_id,
        "n_tokens": offsets[-1],
        "ids": b"".join(piece.ids for piece in pieces),
        "pieces": [
            (p.doc_id, p.piece, p.start, p.length, offset)
            for p, offset in zip(pieces, offsets)
        ],
    }
