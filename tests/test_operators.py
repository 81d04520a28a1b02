"""Tests for the relational operators, using large-input code paths and brute-force reference results."""

import random
import statistics
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_sorted_rows
from trendmart.operators.conform import conform_to_schema
from trendmart.operators.constraints import KeyConstraint
from trendmart.operators.cooccurrence import frequent_pairs
from trendmart.operators.graphs import connected_components
from trendmart.operators.lookups import Lookup
from trendmart.operators.numbering import assign_row_numbers
from trendmart.operators.order_statistics import exact_median
from trendmart.operators.picking import first_per_key, last_per_key
from trendmart.schemas import BIGINT, BOOLEAN, build_schema

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_first_and_last_per_key_preserve_nulls(spark):
    df = make_df(
        spark,
        "key string, run int, line int, value int",
        [("a", 2, 1, 5), ("a", 1, 9, None), ("b", 1, 1, 3)],
    )
    assert collect_sorted_rows(
        first_per_key(df, ["key"], ["run", "line"], ["value"])
    ) == [("a", None), ("b", 3)]
    assert collect_sorted_rows(last_per_key(df, ["key"], ["line"], ["value"])) == [
        ("a", None),
        ("b", 3),
    ]


def test_row_numbers_are_consecutive_across_partitions(spark):
    values = random.Random(1).sample(range(10**6), 500)
    numbered_df, count = assign_row_numbers(
        make_df(spark, "value int", zip(values)), ["value"], "number"
    )
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    assert (collect_sorted_rows(numbered_df), count) == (
        list(zip(sorted(values), range(1, 501))),
        500,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = (
        ["hot"] * 40 + ["hot and unmatched"] * 30 + [None] * 20 + ["cold", "unmatched"]
    )
    df = make_df(spark, "id int, key string", enumerate(keys))
    lookup_df = make_df(
        spark,
        "key string, figure int",
        [("hot", 1), ("cold", 2), (None, 3), ("unused", 4)],
    )
    assert collect_sorted_rows(
        Lookup.pin(lookup_df).attach_to(df, ["key"], ["id"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(300).withColumn("key", F.lit("hot"))
    joined_df = Lookup.pin(df.groupBy("key").count()).attach_to(df, ["key"], ["id"])
    assert (
        max(
            Counter(
                collect_sorted_rows(joined_df.select(F.spark_partition_id()))
            ).values()
        )
        < 200
    )


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 240)),
        (500, 200),
        (900, 900),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in (*range(201, 240), 500)
    ]
    assert_rows_equal(
        connected_components(make_df(spark, "a int, b int", edges)), expected
    )


def test_frequent_pairs_are_exact_for_long_and_duplicate_arrays(spark):
    rng = random.Random(3)
    arrays = (
        [rng.sample(range(300), size) for size in (0, 1, 5, 129, 257, 300)]
        + [[1, 2, 999]] * 3
        + [None]
    )
    result = frequent_pairs(
        make_df(spark, "id int, items array<int>", enumerate(arrays)), "id", "items", 3
    )
    items = dict(collect_sorted_rows(result.items.select("item_id", "item")))
    pairs = {
        tuple(sorted((items[a], items[b]))): pair_count
        for a, b, pair_count in collect_sorted_rows(result.pairs)
    }
    expected_counts = Counter(
        pair for array in arrays for pair in combinations(sorted(array or []), 2)
    )
    assert pairs == {
        pair: count for pair, count in expected_counts.items() if count >= 3
    }


def test_medians_are_exact(spark):
    rng = random.Random(4)
    groups = {
        "single": [7],
        "far apart": [-(2**50), 2**62],
        "ties": [0, 5, 5, 5, 9, 9],
        "close": [10**9 + rng.randrange(1000) for _ in range(200)],
        "signs": [rng.randrange(-50, 50) for _ in range(201)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in (*values, None)
    ]
    medians_df = exact_median(
        make_df(spark, "name string, value bigint", rows), ["name"], "value"
    )
    assert dict(collect_sorted_rows(medians_df)) == {
        name: statistics.median(values) for name, values in groups.items()
    }


def test_key_constraints_count_duplicates_and_orphans_but_ignore_nulls(spark):
    df = make_df(spark, "key int", zip([1, 1, 1, 2, 3, 3, None, None]))
    assert collect_sorted_rows(
        KeyConstraint("unique", df, ["key"]).violating_keys()
    ) == [("unique", "1", 2), ("unique", "3", 1)]
    assert collect_sorted_rows(
        KeyConstraint("parent", df, ["key"], df.filter("key < 3")).violating_keys()
    ) == [("parent", "3", 2)]


def test_conform_to_schema_matches_columns_by_name_and_casts_invalid_values_to_null(
    spark,
):
    df = make_df(
        spark,
        "extra int, flag string, number string",
        [(0, "TRUE", "12k"), (0, "maybe", "3.0")],
    )
    schema = build_schema(number=BIGINT, flag=BOOLEAN, absent=BIGINT)
    assert collect_sorted_rows(conform_to_schema(df, schema, allow_missing=True)) == [
        (None, True, None),
        (3, None, None),
    ]
    with pytest.raises(ValueError, match="absent is missing"):
        conform_to_schema(df, schema)
