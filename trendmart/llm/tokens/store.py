"""On-disk token id store, entropy-coded in independent blocks that can be decoded in parallel.

A store is a directory of three Parquet tables. They are written through Spark's commit protocol, so a failed task
leaves no partial output:

``frequencies``
    The token frequency table shared by all blocks, computed over the whole corpus.
``blocks``
    The encoded ids with their checkpoints and checksums. Shards are range-partitioned by ``doc_id``.
``shards``
    The global start offset of each shard. It is written last, so an incomplete store cannot be read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trendmart.llm.documents import get_id_column, get_text_column
from trendmart.llm.text.chunks import lengths_to_offsets, iter_text_chunks
from trendmart.llm.tokens.blocks import (
    BLOCK_SCHEMA,
    Document,
    encode_shard,
    iter_verified_blocks,
)
from trendmart.llm.tokens.encoder import Encoder
from trendmart.llm.tokens.rans import RansCoder, normalize_frequencies
from trendmart.llm.tokens.vocabulary import load_vocabulary
from trendmart.operators.lookups import materialize_lookup
from trendmart.runtime import pin

_FREQUENCIES_SCHEMA = "token_id long, frequency long"
_SHARDS_SCHEMA = "shard int, shard_start long"

# Blocks are already compressed. Small row groups keep files splittable across tasks and bound reader memory.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
    "parquet.enable.dictionary": "false",
}


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    block_ids: int = 2**20,
    checkpoint_ids: int = 2**19,
) -> None:
    """Write each document's token ids, followed by ``end_id``, in ``doc_id`` order to the new directory ``path``.

    Each text is tokenized once, in full; null text is treated as empty. Every row is stored: null ``doc_id`` values
    sort first, and duplicates are ordered deterministically by content. Empty input produces an empty store.
    """
    spark = documents.sparkSession
    tokenized = pin(_tokenize_and_compress(documents, tokenizer_file, end_id))
    frequencies = normalize_frequencies(_count_token_ids(tokenized))
    spark.createDataFrame(list(frequencies.items()), _FREQUENCIES_SCHEMA).coalesce(
        1
    ).write.parquet(f"{path}/frequencies")
    frequencies_bc = spark.sparkContext.broadcast(frequencies)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        return encode_shard(
            shard,
            _decompress_documents(batches),
            RansCoder(frequencies_bc.value),
            block_ids,
            checkpoint_ids,
        )

    sorted_df = tokenized.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "ids"
    )
    sorted_df.mapInArrow(
        encode_partition, from_arrow_schema(BLOCK_SCHEMA)
    ).write.options(**_BLOCK_FILE_OPTIONS).parquet(f"{path}/blocks")
    shard_sizes = dict(
        sorted(_read_blocks(spark, path).groupBy("shard").sum("n_ids").collect())
    )
    shard_offsets = list(zip(shard_sizes, accumulate(shard_sizes.values(), initial=0)))
    spark.createDataFrame(shard_offsets, _SHARDS_SCHEMA).coalesce(1).write.parquet(
        f"{path}/shards"
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids`` (little-endian uint32).

    A checksum mismatch in any block fails the job.
    """
    frequencies_bc = spark.sparkContext.broadcast(_read_frequencies(spark, path))

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(frequencies_bc.value)
        for block in iter_verified_blocks(batches):
            ids = np.concatenate(
                [
                    coder.decode(block["stream"], checkpoint)
                    for checkpoint in block["checkpoints"]
                ]
            )
            offsets = lengths_to_offsets(block["doc_lengths"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "start": block["start"] + offsets[:-1],
                    "n_tokens": block["doc_lengths"],
                    "ids": [
                        doc_tokens.tobytes()
                        for doc_tokens in np.split(ids, offsets[1:-1])
                    ],
                }
            )

    return _read_blocks_with_offsets(spark, path).mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the token range ``start:end`` as contiguous chunks of ``start`` and ``ids``, e.g. to resume training.

    Decoding begins at the nearest checkpoint, not at the beginning of a block or document.
    """
    frequencies_bc = spark.sparkContext.broadcast(_read_frequencies(spark, path))

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(frequencies_bc.value)
        for block in iter_verified_blocks(batches):
            for checkpoint in block["checkpoints"]:
                checkpoint_start = block["start"] + checkpoint["first"]
                low = max(start - checkpoint_start, 0)
                high = min(end - checkpoint_start, checkpoint["n_ids"])
                if low < high:
                    ids = coder.decode(block["stream"], checkpoint)[low:high]
                    yield pa.record_batch(
                        {"start": [checkpoint_start + low], "ids": [ids.tobytes()]}
                    )

    overlaps_range = (F.col("start") < end) & (F.col("start") + F.col("n_ids") > start)
    return (
        _read_blocks_with_offsets(spark, path)
        .where(overlaps_range)
        .mapInArrow(decode_partition, "start long, ids binary")
    )


def _tokenize_and_compress(
    documents: DataFrame, tokenizer_file: str | None, end_id: int
) -> DataFrame:
    """Tokenize documents and compress the ids to about a third of their size for materialization and shuffling."""
    vocabulary_bc = documents.sparkSession.sparkContext.broadcast(
        load_vocabulary(tokenizer_file)
    )

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary_bc.value)
        compress = zstandard.ZstdCompressor(level=1).compress
        for chunk, _ in iter_text_chunks(batches):
            downcast_ids = [
                ids.astype(np.min_scalar_type(ids.max()))
                for _, ids in encoder.documents([chunk], end_id)
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "id_bytes": pa.array(
                        [ids.itemsize for ids in downcast_ids], pa.int8()
                    ),
                    "ids": [compress(ids.tobytes()) for ids in downcast_ids],
                }
            )

    texts = documents.select(get_id_column(documents), get_text_column(documents))
    return texts.mapInArrow(
        tokenize_partition, "doc_id long, id_bytes byte, ids binary"
    )


def _decompress_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[Document]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for doc_id, id_bytes, ids in zip(
            batch["doc_id"].to_pylist(), batch["id_bytes"].to_pylist(), batch["ids"]
        ):
            yield doc_id, np.frombuffer(decompress(ids.as_py()), f"u{id_bytes}")


def _count_token_ids(tokenized: DataFrame) -> dict[int, int]:
    """Count occurrences of each token id. Per-task state and the result are bounded by the vocabulary size."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for _, ids in _decompress_documents(batches):
            if (pad_width := int(ids.max()) + 1 - len(counts)) > 0:
                counts = np.pad(counts, (0, pad_width))
            np.add.at(counts, ids, 1)
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"token_id": seen_ids, "uses": counts[seen_ids]})

    return dict(
        tokenized.mapInArrow(count_partition, "token_id long, uses long")
        .groupBy("token_id")
        .sum("uses")
        .collect()
    )


def _read_frequencies(spark: SparkSession, path: str) -> dict[int, int]:
    return dict(
        spark.read.schema(_FREQUENCIES_SCHEMA).parquet(f"{path}/frequencies").collect()
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(BLOCK_SCHEMA)).parquet(f"{path}/blocks")


def _read_blocks_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    shards = materialize_lookup(
        spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
    )
    return (
        _read_blocks(spark, path)
        .join(shards, "shard")
        .withColumn("start", F.col("shard_start") + F.col("offset"))
    )
