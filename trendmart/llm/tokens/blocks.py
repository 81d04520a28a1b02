"""Encoding and verification of token store blocks. Each block is one row holding the token ids of whole documents."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from trendmart.llm.tokens.rans import RansCoder, CorruptBlockError

Document = tuple[int | None, np.ndarray]

_CHECKPOINT_TYPE = pa.struct(
    {
        "first": pa.int64(),
        "n_ids": pa.int64(),
        "word": pa.int64(),
        "states": pa.binary(),
        "crc32": pa.int64(),
    }
)

# ``offset`` is the number of ids in the shard's preceding blocks. ``crc32`` covers the stream and document metadata.
BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "offset": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "checkpoints": pa.list_(_CHECKPOINT_TYPE),
        "stream": pa.binary(),
        "crc32": pa.int64(),
    }
)


def encode_shard(
    shard: int,
    documents: Iterable[Document],
    coder: RansCoder,
    block_size: int,
    checkpoint_ids: int,
) -> Iterator[pa.RecordBatch]:
    """Encode documents in order into blocks of at most ``block_size`` ids. A longer document gets its own block."""
    offset = 0
    for block_docs in _group_into_blocks(documents, block_size):
        doc_ids, ids_per_doc = zip(*block_docs)
        ids = np.concatenate(ids_per_doc)
        stream, checkpoints = coder.encode(ids, checkpoint_ids)
        block = {
            "shard": shard,
            "offset": offset,
            "n_ids": len(ids),
            "doc_ids": doc_ids,
            "doc_lengths": [len(token_ids) for token_ids in ids_per_doc],
            "checkpoints": checkpoints,
            "stream": stream,
        }
        yield pa.RecordBatch.from_pylist(
            [block | {"crc32": _checksum(block)}], BLOCK_SCHEMA
        )
        offset += len(ids)


def iter_verified_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each block after verifying its checksum, so a corrupt block raises before it is decoded."""
    for batch in batches:
        for index in range(len(batch)):
            (block,) = batch[index : index + 1].to_pylist()
            if _checksum(block) != block["crc32"]:
                raise CorruptBlockError(
                    f"The block at {block['offset']} of shard {block['shard']} fails its checksum."
                )
            yield block


def _group_into_blocks(
    documents: Iterable[Document], block_size: int
) -> Iterator[list[Document]]:
    block_docs, n_ids = [], 0
    for doc_id, ids in documents:
        if block_docs and n_ids + len(ids) > block_size:
            yield block_docs
            block_docs, n_ids = [], 0
        block_docs.append((doc_id, ids))
        n_ids += len(ids)
    if block_docs:
        yield block_docs


def _checksum(block: dict) -> int:
    metadata = json.dumps(
        [block[name] for name in ("shard", "offset", "doc_ids", "doc_lengths")]
    )
    return zlib.crc32(block["stream"], zlib.crc32(metadata.encode()))
