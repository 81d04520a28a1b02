"""Test that sketch estimates match exact results within their error bounds."""

import bisect
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests import plain_reading as plain
from tests.compare import collect_sorted_rows
from trendmart.queries import reports
from trendmart.reports.estimates import frequent_tags


def by_country(data_dir):
    rows_by_country = defaultdict(list)
    for row in plain.read_table_rows(data_dir, "staged_rows"):
        rows_by_country[row["country_code"]].append(row)
    return rows_by_country


def test_distinct_reach(spark, data_dir):
    groups = defaultdict(list)
    for row in plain.read_table_rows(data_dir, "staged_rows"):
        if day := plain.day_of(row["trending_date"]):
            for country in (row["country_code"], None):
                for month in (day.replace(day=1), None):
                    groups[country, month].append(row)

    actual = collect_sorted_rows(reports.approx_distinct_reach(spark, data_dir))

    assert {row[:2]: row[2] for row in actual} == {
        key: len(rows) for key, rows in groups.items()
    }
    for country, month, _, *estimates in actual:
        for column, estimate in zip(("video_id", "channel_title"), estimates):
            exact = len({row[column] for row in groups[country, month]} - {None})
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_view_quantiles(spark, data_dir):
    views = {
        country: sorted(row["views"] for row in rows if row["views"] is not None)
        for country, rows in by_country(data_dir).items()
    }

    actual = collect_sorted_rows(reports.approx_view_quantiles(spark, data_dir))

    assert len(actual) == 4 * sum(map(bool, views.values()))
    for country, percentile, count, value in actual:
        min_rank = bisect.bisect_left(views[country], value) + 1
        max_rank = bisect.bisect_right(views[country], value)
        tolerance = 0.001 * count + 1
        assert count == len(views[country]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_frequent_tags(spark, data_dir):
    actual = collect_sorted_rows(reports.approx_frequent_tags(spark, data_dir))
    for country, rows in by_country(data_dir).items():
        tag_sets = (
            {tag.strip(' "').lower() for tag in (row["tags"] or "").split("|")}
            for row in rows
        )
        exact = Counter(tag for tags in tag_sets for tag in tags - {"", "[none]"})
        estimates = {
            tag: frequency
            for code, tag, count, frequency in actual
            if (code, count) == (country, len(rows))
        }
        assert {
            tag for tag, count in exact.items() if count >= 0.02 * len(rows)
        } <= estimates.keys()
        for tag, frequency in estimates.items():
            assert exact[tag] >= 0.01 * len(rows) and abs(
                frequency - exact[tag]
            ) <= 0.005 * len(rows)


def test_finds_frequent_tag_when_cardinality_far_exceeds_sketch_size(spark):
    tags_expr = "concat_ws('|', if(id % 50 = 0, 'common', NULL), if(id % 101 = 0, 'rare', NULL), id, -id)"
    staged_df = spark.range(100_000).select(
        F.lit("SE").alias("country_code"), F.expr(tags_expr).alias("tags")
    )
    [(_, tag, count, frequency)] = collect_sorted_rows(frequent_tags(staged_df))
    assert (tag, count) == ("common", 100_000) and abs(frequency - 2000) <= 500


def test_frequent_tags_has_no_per_row_tag_limit(spark):
    staged_df = spark.sql(
        "SELECT 'SE' AS country_code, array_join(sequence(1, 5000), '|') AS tags"
    )
    assert frequent_tags(staged_df).count() == 5000
