"""Find connected components of similar shingle sets without enumerating all pairs in a large group.

Small buckets get a full Hamming join. A large bucket is probed only by its most central member, which links n
near-duplicates with n comparisons. If it still spans several groups, because of shared boilerplate or heavily
edited copies, the remainder is resolved exactly by prefix filtering: its members are re-indexed by their rarest
shingles and probe those buckets in rounds until no bucket holds two groups that could still be linked.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain, repeat

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmart.llm.duplicates.hamming import MultiIndex
from trendmart.operators.graphs import connected_components
from trendmart.operators.lookups import Lookup
from trendmart.operators.picking import top_per_group
from trendmart.operators.skew import HotKeys
from trendmart.runtime import pin, materialize_with_metrics

MAX_SMALL_BUCKET_SIZE = 8

# Probes per bucket in successive rounds. Spark applies per-bucket limits of up to 1,000 before the shuffle.
PROBES_PER_TURN = (16, 512)

# ``reach`` is the largest set size a posting's node can link to. ``turn`` is the probe order in a bucket, ascending.
_POSTING_COLUMNS = ["bucket", "node", "size", "reach", "group", "turn"]
_PROBE_COLUMNS = [
    "bucket",
    "probe",
    "probe_size",
    "probe_reach",
    "probe_group",
    "probe_turn",
]
_CANDIDATE_PAIR_CONDITION = """
    group != probe_group AND size <= probe_reach AND probe_size <= reach
    AND (probe_turn < turn OR probe_turn = turn AND probe < node)
"""


@dataclass(frozen=True)
class Linker:
    """Links similar nodes into connected components.

    For every ``node`` in a shared bucket, ``sets`` holds its materialized ``shingles`` and ``signatures`` holds its
    signature.
    """

    index: MultiIndex
    signatures: Lookup
    sets: DataFrame
    min_percent: int

    def groups(self, postings: DataFrame, hot_buckets: HotKeys) -> DataFrame:
        """Return each linked ``node`` with the ``root`` of its group. Root nodes have no row of their own.

        ``postings`` has ``bucket``, the bucket's member ``count``, ``node``, shingle set ``size`` and ``centrality``.
        """
        initial_cols = {
            "reach": self._largest_partner(F.col("size")),
            "group": F.col("node"),
            "turn": -F.col("centrality"),
        }
        postings = postings.withColumns(initial_cols)
        is_large_bucket = F.col("count") > MAX_SMALL_BUCKET_SIZE
        large_buckets = postings.filter(is_large_bucket).select(_POSTING_COLUMNS)
        centres = _top_postings_per_bucket(large_buckets, 1)
        probes = (
            postings.filter(~is_large_bucket).select(_POSTING_COLUMNS).union(centres)
        )
        roots = connected_components(self._links(postings, probes, hot_buckets))
        unresolved = _filter_unresolved_postings(
            _regroup_postings(large_buckets, centres, _build_memberships(roots)),
            hot_buckets,
        )
        return self._settled(
            Lookup.pin(unresolved.select("node", "size", "group", "turn").distinct()),
            roots,
        )

    def _settled(self, unresolved: Lookup, roots: DataFrame) -> DataFrame:
        if not unresolved.size:
            return roots
        postings, hot_buckets = self._rarest_shingles(unresolved)
        for probe_limit in chain(PROBES_PER_TURN, repeat(PROBES_PER_TURN[-1])):
            pending, pending_metrics = materialize_with_metrics(
                _filter_unresolved_postings(postings, hot_buckets), rows=F.count("*")
            )
            if not pending_metrics["rows"]:
                break
            probes = _top_postings_per_bucket(pending, probe_limit)
            links, link_metrics = materialize_with_metrics(
                self._links(pending, probes, hot_buckets), rows=F.count("*")
            )
            if link_metrics["rows"]:
                roots = connected_components(links.union(roots))
            postings = _regroup_postings(
                pending,
                probes,
                _build_memberships(roots) if link_metrics["rows"] else None,
            )
        return roots

    def _rarest_shingles(self, members: Lookup) -> tuple[DataFrame, HotKeys]:
        """Index each member by every shingle that could be the rarest one it shares with a similar member.

        All other shingles the pair shares are more frequent, which bounds their overlap (Xiao et al., 2008).
        Shingles that occur in only one group are skipped because they cannot link it to another.
        """
        occurrences = (
            self.sets.join(members.hinted(), "node")
            .withColumn("bucket", F.explode("shingles"))
            .drop("shingles")
        )
        mixed_buckets = pin(
            occurrences.groupBy("bucket")
            .agg(_has_multiple_groups(), F.count("*").alias("count"))
            .filter("mixed")
        )
        hot_buckets = HotKeys.among(mixed_buckets, ["bucket"])
        max_overlap = (
            F.row_number()
            .over(Window.partitionBy("node").orderBy(F.desc("count"), "bucket"))
            .cast("long")
        )
        ranked = hot_buckets.join(
            occurrences, mixed_buckets, ["node"], "inner"
        ).withColumn("overlap", max_overlap)
        prefixes = ranked.filter(
            100 * F.col("overlap") >= self.min_percent * F.col("size")
        )
        return (
            pin(
                prefixes.withColumn(
                    "reach", self._largest_partner(F.col("overlap"))
                ).select(_POSTING_COLUMNS)
            ),
            hot_buckets,
        )

    def _links(
        self, postings: DataFrame, probes: DataFrame, hot_buckets: HotKeys
    ) -> DataFrame:
        condition = F.expr(_CANDIDATE_PAIR_CONDITION)
        return self._confirmed(
            self.index.join(
                postings,
                probes.toDF(*_PROBE_COLUMNS),
                self.signatures,
                hot_buckets,
                condition,
            )
        )

    def _confirmed(self, candidates: DataFrame) -> DataFrame:
        """Keep the pairs whose exact Jaccard similarity meets the threshold. Only the candidates' sets are shuffled."""
        pairs = Lookup.pin(candidates)
        probe_counts = Lookup.pin(pairs.rows.groupBy("probe").count())
        probe_sets = self.sets.toDF("probe", "probe_shingles").join(
            probe_counts.hinted(), "probe", "left_semi"
        )
        joined = HotKeys.among(probe_counts.rows, ["probe"]).join(
            self.sets.join(pairs.hinted(), "node"),
            probe_sets.hint("merge"),
            ["node"],
            "inner",
        )
        overlap = F.size(F.array_intersect("shingles", "probe_shingles")).cast("long")
        total_size = F.size("shingles").cast("long") + F.size("probe_shingles")
        return joined.filter(
            (100 + self.min_percent) * overlap >= self.min_percent * total_size
        ).select("node", "probe")

    def _largest_partner(self, overlap: Column) -> Column:
        """Return the largest set size that can be similar to a set of ``size``, given ``overlap`` shared shingles."""
        return F.floor(overlap * (100 + self.min_percent) / self.min_percent) - F.col(
            "size"
        )


def _top_postings_per_bucket(postings: DataFrame, limit: int) -> DataFrame:
    return pin(
        top_per_group(
            postings, ["bucket"], [F.col("turn"), F.col("node")], limit
        ).select(_POSTING_COLUMNS)
    )


def _build_memberships(roots: DataFrame) -> DataFrame:
    """Return each linked ``node``, its ``root`` and that root's node ``count``, with a join hint applied."""
    return Lookup.pin(
        Lookup.pin(roots.groupBy("root").count()).attach_to(roots, ["root"], ["node"])
    ).hinted()


def _regroup_postings(
    postings: DataFrame, probes: DataFrame, memberships: DataFrame | None
) -> DataFrame:
    """Drop the postings already used as probes and update the group assignments of the rest.

    Small groups probe first, which also resolves the large ones.
    """
    remaining = postings.join(probes, ["bucket", "node"], "left_anti")
    if memberships is None:
        return remaining
    updated_cols = {"group": F.coalesce("root", "node"), "turn": F.zeroifnull("count")}
    return (
        remaining.join(memberships, "node", "left")
        .withColumns(updated_cols)
        .select(_POSTING_COLUMNS)
    )


def _filter_unresolved_postings(postings: DataFrame, hot_buckets: HotKeys) -> DataFrame:
    """Keep the postings whose bucket spans multiple groups and has a compatible range of set sizes."""
    bucket_stats = postings.groupBy("bucket").agg(
        _has_multiple_groups(),
        F.min("size").alias("least"),
        F.max("reach").alias("furthest"),
    )
    with_stats = hot_buckets.join(
        postings, bucket_stats.filter("mixed"), ["node"], "inner"
    )
    return with_stats.filter("least <= reach AND size <= furthest").select(
        _POSTING_COLUMNS
    )


def _has_multiple_groups() -> Column:
    return (F.min("group") != F.max("group")).alias("mixed")
