"""Build a sharded vector index and search it with blocks of queries."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmart.llm.search.shard import SHARD_SCHEMA, Searcher, Shard
from trendmart.operators.picking import top_per_group
from trendmart.runtime import pin, materialize_with_metrics


def to_fixed_point(embedding: Column, scale: int = 1024) -> Column:
    """Quantise components to ``floor(scale * x)`` in double precision, or return null if any is null or not finite."""
    components = embedding.cast("array<double>")
    all_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    return F.when(all_finite, F.transform(components, lambda x: F.floor(scale * x)))


@dataclass(frozen=True)
class ImpactIndex:
    """Materialised ``shards``, one row each with an id below ``n_shards``. ``norm`` is the largest vector's L2 norm."""

    shards: DataFrame
    n_shards: int
    norm: float

    @classmethod
    def build(
        cls, vectors: DataFrame, shard_rows: int = 16384, levels: int = 24
    ) -> ImpactIndex:
        """Index rows of ``vec_id`` and an integer ``vector`` in shards of about ``shard_rows`` rows.

        Rows with a null id, vector or component are dropped. For duplicate ids, the lexicographically smallest
        vector is kept. Short vectors are zero-padded. Rows are hash-partitioned by id, so identical vectors are
        spread across shards.
        """
        prepared_vectors, count, max_norm = _prepare_vectors(vectors)
        n_shards = max(math.ceil(count / shard_rows), 1)

        def build_shard(group: pa.Table) -> pa.Table:
            shard = Shard.build(
                group["vec_id"].to_numpy(), _to_padded_matrix(group["vector"]), levels
            )
            return pa.table({"shard": group["shard"][:1], **shard.as_columns()})

        shard_groups = prepared_vectors.withColumn(
            "shard", _hash_partition_id(n_shards)
        ).groupBy("shard")
        return cls(
            pin(shard_groups.applyInArrow(build_shard, f"shard int, {SHARD_SCHEMA}")),
            n_shards,
            max_norm,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        exclude_own: bool = True,
        block_rows: int = 1024,
    ) -> DataFrame:
        """Return each query's top ``k`` by inner product as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        Queries have the same schema and cleaning rules as indexed rows. Results are exact, and ties go to the
        smaller id. ``exclude_own`` excludes the row with the query's id. Raises ``ValueError`` if scores could
        overflow 64 bits.

        Each task searches one shard with about ``block_rows`` queries, so neither side is broadcast or fully loaded
        into memory.
        """
        if k < 1:
            raise ValueError("k must be positive.")
        prepared_queries, count, max_norm = _prepare_vectors(queries)
        if max_norm * self.norm >= 2**63:
            raise ValueError(
                "The inner products of these vectors may not fit in 64 bits."
            )
        n_blocks = max(math.ceil(count / block_rows), 1)

        def search_tile(shard_table: pa.Table, query_block: pa.Table) -> pa.Table:
            results = [np.empty((3, 0), np.int64)]
            if len(shard_table) and len(query_block):
                shard = Shard.from_row(shard_table)
                searcher = Searcher(shard)
                for query_id, query in zip(
                    query_block["vec_id"].to_pylist(),
                    _to_padded_matrix(query_block["vector"], len(shard.errors)),
                ):
                    ids, scores = searcher.top(
                        query, k, query_id if exclude_own else None
                    )
                    results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
            return pa.table(
                list(np.hstack(results)), names=["query_id", "vec_id", "score"]
            )

        shards = self.shards.withColumn(
            "block", _explode_partition_ids(n_blocks)
        ).groupBy("shard", "block")
        query_blocks = prepared_queries.withColumn(
            "block", _hash_partition_id(n_blocks)
        ).withColumn("shard", _explode_partition_ids(self.n_shards))
        tiles = shards.cogroup(query_blocks.groupBy("shard", "block"))
        candidates = tiles.applyInArrow(
            search_tile, "query_id long, vec_id long, score long"
        )
        top_k = top_per_group(
            candidates, ["query_id"], [F.desc("score"), F.asc("vec_id")], k
        )
        return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _prepare_vectors(vectors: DataFrame) -> tuple[DataFrame, int, float]:
    """Drop rows with nulls, deduplicate by id and materialise. Return the rows, their count and the maximum L2 norm."""
    typed_vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_vectors = typed_vectors.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    squared_norm = F.aggregate(
        F.col("vector").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    deduplicated = (
        valid_vectors.groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("norm", F.sqrt(squared_norm))
    )
    rows, metrics = materialize_with_metrics(
        deduplicated, rows=F.count("*"), norm=F.zeroifnull(F.max("norm"))
    )
    return rows.drop("norm"), metrics["rows"], metrics["norm"]


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as zero-padded rows, truncated to ``width`` if given (the other operand is zero beyond it)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]
