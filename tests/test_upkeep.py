"""Tests for the results and idempotency of corrections, summaries, compaction, repairs and merges."""

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    RUN_1,
    RUN_2,
    RUN_3,
    make_staged_row,
    make_row_without_category_name,
)
from tests.compare import collect_sorted_rows
from trendmart.plans.compaction import compact
from trendmart.plans.corrections import merge_latest_attributes, restate_facts
from trendmart.plans.export import export_flat
from trendmart.plans.flow import snapshot
from trendmart.plans.load import load_warehouse
from trendmart.plans.merge import merge_warehouse
from trendmart.plans.repair import repair_ids, with_restored_ids
from trendmart.plans.summary import build_summary, refresh_summary
from trendmart.plans.waiting import replay_waiting
from trendmart.quality.accounting import quarantine_rejected
from trendmart.quality.deliveries import delivery_drift
from trendmart.quality.integrity import validate
from trendmart.schemas import COUNT_COLUMNS, FACT_KEY_WITH_COUNTRY, FLAG_COLUMNS
from trendmart.sources.data_folder import DataFolder
from trendmart.sources.staging import filter_valid_video_ids
from trendmart.sources.warehouse import Warehouse


def test_restate_facts_rewrites_only_changed_partition(site):
    warehouse = site.warehouse(
        make_staged_row(likes=5),
        make_staged_row(video_id="neighbour"),
        make_staged_row(trending_date="23.01.12"),
    )
    december_files = site.data_files("warehouse/fact_views/trending_month=2023-12-01")
    staging = site.stage(
        make_staged_row(views=300),
        make_staged_row(views=90, run_date=RUN_2),
        make_staged_row(views=1, run_date=RUN_3, country_code="NO"),
    )

    assert [restate_facts(staging, warehouse) for _ in range(2)] == [1, 0]
    assert collect_sorted_rows(warehouse.facts.read().select("views", "likes")) == [
        (90, None),
        (100, None),
        (100, None),
    ]
    assert december_files and december_files <= site.data_files()


def test_merge_latest_attributes_upserts_non_null_values(site):
    warehouse = site.warehouse(
        make_staged_row(video_id="edited", tags="kept"),
        make_staged_row(video_id="quiet"),
    )
    staging = site.stage(
        make_staged_row(video_id="edited", title="Renamed"),
        make_staged_row(video_id="added", channel_title="Newcomer"),
    )

    assert [merge_latest_attributes(staging, warehouse) for _ in range(2)] == [2, 0]
    assert collect_sorted_rows(
        warehouse.videos.read().select(
            "video_sk", "video_id", "title", "tags", "channel_id"
        )
    ) == [
        (1, "edited", "Renamed", "kept", 1),
        (2, "quiet", "A title", None, 1),
        (3, "added", "A title", None, 2),
    ]


def test_refresh_summary_is_idempotent(site):
    warehouse = site.warehouse(
        make_staged_row(), make_staged_row(trending_date="23.01.12")
    )
    summary = build_summary(warehouse)
    load_scope = load_warehouse(
        site.stage(make_staged_row(trending_date="24.31.01", views=150)), warehouse
    ).facts.scope

    assert [refresh_summary(warehouse, load_scope), refresh_summary(warehouse)] == [
        1,
        0,
    ]
    assert collect_sorted_rows(summary.read()) == [
        (1, dt.date(2023, 12, 1), 1, 0, 1, 100),
        (1, dt.date(2024, 1, 1), 2, 1, 1, 150),
    ]


def test_compaction_is_idempotent(site):
    compacted = compact(
        site.stage(
            make_staged_row(run_date=RUN_3),
            make_staged_row(),
            make_staged_row(),
            make_staged_row(views=101),
        ),
        site.path("once"),
    )
    assert collect_sorted_rows(
        compacted.read().select("row_id", "copies", "last_run_date")
    ) == [(2, 3, RUN_3), (4, 1, RUN_1)]
    assert collect_sorted_rows(
        compact(compacted, site.path("twice")).read()
    ) == collect_sorted_rows(compacted.read())
    with pytest.raises(ValueError, match="onto itself"):
        compact(compacted, site.path("once"))


def test_export_fully_overwrites_previous_export(site):
    export_flat(
        site.warehouse(make_staged_row(trending_date="23.01.12")), site.path("export")
    )
    exported = export_flat(site.warehouse(make_staged_row()), site.path("export"))
    assert collect_sorted_rows(exported.read().select("year", "month")) == [(2024, "1")]


def test_repaired_ids_load_as_distinct_videos(site):
    corrupt_fields = {"video_id": "#NAME?", "publish_time": None}
    staging = site.stage(
        make_staged_row(
            **corrupt_fields,
            thumbnail_link="https://thumbs.example/-bbbbbbbbbb/small.jpg",
        ),
        make_staged_row(
            **corrupt_fields,
            thumbnail_link="https://thumbs.example/-cccccccccc/small.jpg",
        ),
        make_staged_row(**corrupt_fields),
        make_staged_row(),
        make_staged_row(video_id=None, trending_date="24.31.01"),
    )
    warehouse = site.warehouse()
    load_warehouse(repair_ids(staging, site.path("repaired")), warehouse)
    fact_counts = dict(
        collect_sorted_rows(warehouse.flat_facts().groupBy("video_id").count())
    )
    assert fact_counts == {
        "-bbbbbbbbbb": 1,
        "-cccccccccc": 1,
        "#NAME?": 1,
        "aaaaaaaaaaa": 2,
    }


@pytest.mark.parametrize("hidden", [["video_id"], ["video_id", "thumbnail_link"]])
def test_held_out_ids_are_restored(spark, sample_dir, hidden):
    valid_df = filter_valid_video_ids(DataFolder(spark, sample_dir).staged)
    is_held_out = F.col("row_id") % 10 == 0
    restored_df = with_restored_ids(
        valid_df.withColumns(
            {name: F.when(~is_held_out, F.col(name)) for name in hidden}
        )
    )
    expected, actual = (
        dict(collect_sorted_rows(df.filter(is_held_out).select("row_id", "video_id")))
        for df in (valid_df, restored_df)
    )
    assert all(
        video_id in (None, expected[row_id]) for row_id, video_id in actual.items()
    )
    assert sum(video_id is not None for video_id in actual.values()) > 0.9 * len(
        expected
    )


def test_merge_remaps_surrogate_keys_and_keeps_target_rows_on_conflict(site):
    warehouse = site.warehouse(
        make_staged_row(video_id="shared", channel_title="Z", views=1)
    )
    archive = site.warehouse(
        make_staged_row(video_id="shared", channel_title="Z", views=2),
        make_staged_row(
            video_id="shared", channel_title="Z", views=3, trending_date="23.01.12"
        ),
        make_staged_row(video_id="archived", channel_title="A", views=4),
        name="archive",
    )

    null_id_df = (
        archive.videos.read()
        .filter("video_sk = 1")
        .replace(1, 9, "video_sk")
        .replace("archived", None)
    )
    archive.videos.append(null_id_df)
    archive.facts.append(
        archive.facts.read().filter("video_sk = 1").replace(1, 9, "video_sk")
    )

    report = merge_warehouse(archive, warehouse)

    assert report.inserted["fact_views"] == 2
    assert report.left_behind == {"dim_channel": 0, "dim_video": 1, "fact_views": 1}
    assert collect_sorted_rows(
        site.spark.read.parquet(site.path("warehouse/unmerged_dim_video"))
    ) == collect_sorted_rows(null_id_df)
    assert not any(merge_warehouse(archive, warehouse).inserted.values())
    validate(warehouse)
    merged_df = warehouse.flat_facts().select(
        "views", "video_sk", "video_id", "channel_id", "channel_title"
    )
    assert collect_sorted_rows(merged_df) == [
        (1, 1, "shared", 1, "Z"),
        (3, 1, "shared", 1, "Z"),
        (4, 2, "archived", 2, "A"),
    ]
    with pytest.raises(ValueError, match="finer key"):
        merge_warehouse(
            site.warehouse(name="by_country", fact_key=FACT_KEY_WITH_COUNTRY), warehouse
        )


def test_snapshot_imports_database_dump_and_preserves_keys(site):
    original = site.warehouse(make_staged_row(video_id="z"))
    type_overrides = {
        pa.int64(): pa.int32(),
        pa.timestamp("us", "UTC"): pa.timestamp("us"),
    }
    for name, table in original.tables.items():
        arrow_table = table.read().toArrow()
        schema = pa.schema(
            {
                field.name: type_overrides.get(field.type, field.type)
                for field in arrow_table.schema
            }
        )
        pq.write_to_dataset(arrow_table.cast(schema), site.root / "dump" / name)
    warehouse = Warehouse.at(site.spark, site.path("imported"))

    snapshot(Warehouse.at(site.spark, site.path("dump")), warehouse)

    assert collect_sorted_rows(warehouse.flat_facts()) == collect_sorted_rows(
        original.flat_facts()
    )
    assert (
        load_warehouse(
            site.stage(make_staged_row(video_id="z"), make_staged_row(video_id="a")),
            warehouse,
        ).facts.inserted
        == 1
    )
    assert collect_sorted_rows(warehouse.video_keys()) == [("a", 2), ("z", 1)]
    with pytest.raises(ValueError, match="onto itself"):
        snapshot(warehouse, warehouse)


def test_delivery_drift_reports_one_alert_per_drift_type(site):
    second_run_rows = {
        "AR": [make_staged_row()] * 9,
        "BR": [make_staged_row()] * 2,
        "NO": [make_staged_row(), make_staged_row(views=None)] * 5,
        "SE": [make_staged_row(category_id=2)] * 8 + [make_staged_row()] * 2,
    }
    all_rows = [
        *(
            make_staged_row(country_code=country)
            for country in second_run_rows
            for _ in range(10)
        ),
        *(
            {**row, "country_code": code, "run_date": RUN_2}
            for code, rows in second_run_rows.items()
            for row in rows
        ),
    ]
    staging = site.stage(
        *({**row, "video_id": f"v{i}"} for i, row in enumerate(all_rows * 3))
    )
    alerts_df = (
        delivery_drift(staging.read())
        .filter("alerts != ''")
        .select("country_code", "alerts")
    )
    assert collect_sorted_rows(alerts_df) == [
        ("BR", "volume"),
        ("NO", "unusable_rows"),
        ("SE", "category_mix"),
    ]


def test_delivery_drift_flags_category_shift_but_not_small_sample_noise(site):
    rng = random.Random(4)

    def make_file_rows(run_date, country, size, categories):
        file_metadata = {"run_date": run_date, "country_code": country}
        return [
            make_staged_row(
                video_id=f"v{i}", category_id=rng.choice(categories), **file_metadata
            )
            for i in range(size)
        ]

    files = [
        make_file_rows(run, f"C{size}", size, range(15))
        for size in range(3, 43)
        for run in (RUN_1, RUN_2, RUN_3)
    ]
    files += [
        make_file_rows(RUN_1, "SE", 300, range(15)),
        make_file_rows(RUN_2, "SE", 300, range(6)),
    ]
    drift_df = delivery_drift(
        site.stage(*(row for rows in files for row in rows)).read()
    )
    assert collect_sorted_rows(
        drift_df.filter("alerts != ''").select("country_code", "alerts")
    ) == [("SE", "category_mix")]


def test_rejected_and_released_rows_preserve_all_columns(site):
    text_fields = {
        name: f"some {name}"
        for name in ("tags", "thumbnail_link", "description", "file_name")
    }
    fields = (
        text_fields
        | dict.fromkeys(COUNT_COLUMNS, 3)
        | dict.fromkeys(FLAG_COLUMNS, True)
    )
    staging = site.stage(
        make_row_without_category_name(**fields),
        make_row_without_category_name(
            **fields, run_date=RUN_2, category_name="Causes"
        ),
    )
    warehouse, (first_row, duplicate_row) = site.warehouse(), collect_sorted_rows(
        staging.read()
    )

    released, _ = replay_waiting(staging, warehouse, site.path("out"))
    rejected = quarantine_rejected(staging, warehouse, site.path("out"))

    assert collect_sorted_rows(released.read()) == [(*first_row, RUN_2)]
    assert collect_sorted_rows(rejected.read().drop("reason")) == [duplicate_row]
