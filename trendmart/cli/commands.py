"""Registry mapping CLI command names to job and report functions."""

from __future__ import annotations

from trendmart.models.anomalies import flag_inflated
from trendmart.models.categories import suggest_categories
from trendmart.models.forecasts import forecast_next_day_views, forecast_trending_days
from trendmart.models.segments import segment_channels
from trendmart.models.topics import discover_topics
from trendmart.plans import (
    compaction,
    corrections,
    export,
    extract,
    file_loads,
    flow,
    history,
    load,
    merge,
    pack,
    publish,
    removals,
    repair,
    summary,
    waiting,
)
from trendmart.quality import accounting, deliveries, integrity, raw_files
from trendmart.quality.categories import name_conflicts, unmapped_categories
from trendmart.reports import (
    ad_hoc,
    categories,
    channels,
    countries,
    estimates,
    tags,
    videos,
)
from trendmart.sources.categories import category_lookup
from trendmart.streaming import monitors
from trendmart.streaming.extract import stream_extract
from trendmart.streaming.load import stream_load

JOBS = {
    "init": flow.initialise,
    "pack": pack.pack,
    "extract": extract.extract,
    "extract-strictly": extract.extract_strictly,
    "publish": publish.publish,
    "load": load.load_warehouse,
    "load-dimensions": load.load_dimensions,
    "load-facts": load.load_facts,
    "load-in-file-order": file_loads.load_in_file_order,
    "load-readable-files": file_loads.load_readable_files,
    "build": flow.build_from_raw,
    "rebuild": flow.rebuild,
    "snapshot": flow.snapshot,
    "validate": integrity.validate,
    "audit": integrity.audit,
    "quarantine-rejected": accounting.quarantine_rejected,
    "replay-waiting": waiting.replay_waiting,
    "repair-ids": repair.repair_ids,
    "compact": compaction.compact,
    "merge-attributes": corrections.merge_latest_attributes,
    "restate-facts": corrections.restate_facts,
    "retract-run": removals.retract_run,
    "purge-removed": removals.purge_removed,
    "archive-facts": removals.archive_facts,
    "merge-warehouse": merge.merge_warehouse,
    "write-history": history.write_history,
    "build-summary": summary.build_summary,
    "refresh-summary": summary.refresh_summary,
    "export": export.export_flat,
    "stream-extract": stream_extract,
    "stream-load": stream_load,
    "stream-daily-totals": monitors.track_daily_totals,
    "stream-video-progress": monitors.track_video_progress,
    "stream-new-videos": monitors.announce_new_videos,
}

REPORTS = {
    "sql": ad_hoc.run_statement,
    "file-verdicts": raw_files.file_verdicts,
    "garbled-files": raw_files.garbled_files,
    "header-drift": raw_files.header_drift,
    "cell-quality": raw_files.cell_quality,
    "category-names": category_lookup,
    "unmapped-categories": unmapped_categories,
    "category-name-conflicts": name_conflicts,
    "column-profile": deliveries.column_profile,
    "delivery-drift": deliveries.delivery_drift,
    "late-arrivals": deliveries.late_arrivals,
    "list-gaps": deliveries.list_gaps,
    "stage-counts": accounting.stage_counts,
    "key-conflicts": accounting.key_conflicts,
    "lost-listings": accounting.lost_listings,
    "reconcile": accounting.reconcile,
    "daily-top": videos.daily_top,
    "view-gains": videos.view_gains,
    "filled-views": videos.filled_views,
    "streaks": videos.streaks,
    "publish-heatmap": videos.publish_heatmap,
    "calendar-rollup": categories.calendar_rollup,
    "time-to-trend": categories.time_to_trend,
    "engagement": categories.engagement,
    "leaderboard": channels.leaderboard,
    "rolling-week": channels.rolling_week,
    "cohort-retention": channels.cohort_retention,
    "channel-aliases": channels.alias_groups,
    "category-share": countries.category_share,
    "country-overlap": countries.overlap,
    "country-spread": countries.spread,
    "turnover": countries.turnover,
    "top-tags": tags.top_by_category,
    "rising-tags": tags.rising,
    "tag-pairs": tags.pairs,
    "tag-centrality": tags.centrality,
    "distinct-reach": estimates.distinct_reach,
    "view-quantiles": estimates.view_quantiles,
    "frequent-tags": estimates.frequent_tags,
    "suggested-categories": suggest_categories,
    "trending-days-forecast": forecast_trending_days,
    "views-forecast": forecast_next_day_views,
    "channel-segments": segment_channels,
    "topics": discover_topics,
    "inflated-counts": flag_inflated,
}
