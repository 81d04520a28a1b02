"""A multi-index Hamming join (Norouzi, Punjani and Fleet, 2012) over signatures of b-bit symbols.

By the pigeonhole principle, two signatures that differ in fewer than ``chunks * (errors + 1)`` symbols have a chunk
in which at most ``errors`` symbols differ. Each chunk is therefore indexed once for every way of omitting that many
symbols, so every pair within the Hamming radius shares at least one bucket.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmart.operators.lookups import Lookup, with_shuffle_join_hint
from trendmart.operators.skew import HotKeys
from trendmart.runtime import pin


@dataclass(frozen=True)
class MultiIndex:
    """A signature layout and bucketing scheme. A bucket is keyed by ``(chunk_symbols - errors) * bits`` bits."""

    chunks: int
    chunk_symbols: int
    errors: int = 1
    bits: int = 16

    def __post_init__(self) -> None:
        if not (
            self.chunks > 0
            and 0 <= self.errors < self.chunk_symbols
            and 1 <= self.bits <= 16
        ):
            raise ValueError(
                "An index needs chunks with more symbols than errors, and symbols of 1 to 16 bits."
            )

    @classmethod
    def for_similarity(
        cls, min_percent: int, max_miss_rate: float = 1e-6
    ) -> MultiIndex:
        """Return the shortest layout whose false negative rate at the threshold is at most ``max_miss_rate``.

        Chunks are as long as possible while allowing a radius of twice the expected distance. Symbols have 16 bits
        so that unrelated documents do not collide, even in a corpus of tens of billions.
        """
        if not 50 <= min_percent <= 100:
            raise ValueError("The similarity must lie between 50 and 100 percent.")
        chunk_symbols = min(100 // max(100 - min_percent, 1), 8)
        layouts = (cls(chunks, chunk_symbols) for chunks in count(1))
        return next(
            layout
            for layout in layouts
            if layout.miss_probability(min_percent / 100) <= max_miss_rate
        )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance, in symbols, at which a shared bucket is guaranteed."""
        return self.chunks * (self.errors + 1) - 1

    def miss_probability(self, similarity: float) -> float:
        """Return an upper bound on the probability that a pair with this Jaccard similarity is outside the radius."""
        n = self.symbols
        miss_distances = range(self.radius + 1, n + 1)
        return sum(
            math.comb(n, k) * (1 - similarity) ** k * similarity ** (n - k)
            for k in miss_distances
        )

    def postings(self, signatures: DataFrame) -> DataFrame:
        """Explode rows of ``node`` and ``signature`` into postings of ``bucket`` and ``node``."""
        chunk = F.col("chunk")
        symbols = [
            F.get("signature", chunk * self.chunk_symbols + offset)
            for offset in range(self.chunk_symbols)
        ]
        subsets = combinations(symbols, self.chunk_symbols - self.errors)
        buckets = F.array(
            *(
                F.xxhash64(chunk, F.lit(subset_id), *subset)
                for subset_id, subset in enumerate(subsets)
            )
        )
        chunked = signatures.select(
            "node",
            "signature",
            F.explode(F.lit(list(range(self.chunks)))).alias("chunk"),
        )
        return chunked.select(F.explode(buckets).alias("bucket"), "node")

    def shared_postings(self, signatures: DataFrame) -> tuple[DataFrame, HotKeys]:
        """Return the materialized postings of buckets with ``count > 1``, and the buckets too large for one task."""
        postings = self.postings(signatures)
        shared = Lookup.pin(postings.groupBy("bucket").count().filter("count > 1"))
        hot_buckets = HotKeys.among(shared.rows, ["bucket"])
        with_counts = hot_buckets.join(
            postings,
            with_shuffle_join_hint(shared.rows, shared.size),
            ["node"],
            "inner",
        )
        return pin(with_counts), hot_buckets

    def join(
        self,
        postings: DataFrame,
        probes: DataFrame,
        signatures: Lookup,
        hot_buckets: HotKeys,
        condition: Column,
    ) -> DataFrame:
        """Return distinct ``(node, probe)`` pairs that share a bucket, satisfy ``condition`` and are within the radius.

        ``probes`` are postings with ``node`` renamed to ``probe``. ``condition`` may use any column of either side.
        """
        pairs = (
            hot_buckets.join(postings, probes, ["node"], "inner")
            .filter(condition)
            .select("node", "probe")
            .distinct()
        )
        probe_signatures = Lookup(
            signatures.rows.toDF("probe", "probe_signature"), signatures.size
        )
        with_signatures = probe_signatures.attach_to(
            pin(pairs), ["probe"], ["node"]
        ).join(signatures.hinted(), "node")
        mismatches = F.zip_with(
            "signature", "probe_signature", lambda left, right: left != right
        )
        return with_signatures.filter(
            F.size(F.array_remove(mismatches, False)) <= self.radius
        ).select("node", "probe")
