"""Each named query against the DuckDB SQL stating its result, on the test tables and on odd rows."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root
from tests.support import assert_same, duck
from vidlens.plans import entities, explore, extract, load, publish, reports, transform

CASES = {
    "clean_videos": (transform.clean_videos, transform.CLEAN_VIDEOS_SQL),
    "clean_channel_log": (transform.clean_channel_log, transform.CLEAN_CHANNEL_LOG_SQL),
    "duration_seconds": (transform.duration_seconds, transform.DISTINCT_DURATION_SECONDS_SQL),
    "long_form_only": (transform.long_form_only, transform.LONG_FORM_ROWS_SQL),
    "publish_time_features": (transform.publish_time_features, transform.PUBLISH_TIME_FEATURES_SQL),
    "engagement_rates": (transform.engagement_rates, transform.ENGAGEMENT_RATES_SQL),
    "batch_fences": (transform.batch_fences, transform.BATCH_FENCES_SQL),
    "export_clean_csv": (transform.export_clean_csv, transform.CLEAN_VIDEOS_SQL),
    "upsert_videos": (load.upsert_videos, load.MERGED_VIDEOS_SQL),
    "refresh_warehouse": (load.refresh_warehouse, load.MERGED_VIDEOS_SQL),
    "append_snapshots": (load.append_snapshots, load.HISTORY_PLUS_NEW_SNAPSHOTS_SQL),
    "assign_snapshot_ids": (load.assign_snapshot_ids, load.SNAPSHOT_KEY_IDS_SQL),
    "publish_reports": (publish.publish_reports, publish.PUBLISHED_FIGURES_SQL),
    "report_changes": (publish.report_changes, publish.CHANGED_FIGURES_SQL),
    "dashboard_totals": (publish.dashboard_totals, publish.VIDEO_TOTALS_SQL),
    "require_rows": (load.require_rows, load.BATCH_ROW_COUNTS_SQL),
    "video_null_audit": (load.video_null_audit, load.MISSING_VIDEO_FIELDS_SQL),
    "snapshot_null_audit": (load.snapshot_null_audit, load.MISSING_SNAPSHOT_FIELDS_SQL),
    "video_constraint_violations": (load.video_constraint_violations, load.VIDEO_CONSTRAINT_COUNTS_SQL),
    "snapshot_constraint_violations": (load.snapshot_constraint_violations,
                                       load.RAW_LOG_CONSTRAINT_COUNTS_SQL),
    "videos_per_channel": (load.videos_per_channel, load.TOP_CHANNELS_BY_VIDEOS_SQL),
    "snapshots_per_channel": (load.snapshots_per_channel, load.TOP_CHANNELS_BY_SNAPSHOTS_SQL),
    "publication_range": (load.publication_range, load.PUBLICATION_SPAN_SQL),
    "view_stats": (load.view_stats, load.VIEWS_PER_CHANNEL_STATS_SQL),
    "iqr_fences": (reports.iqr_fences, reports.GLOBAL_VIEW_FENCES_SQL),
    "classify_outliers": (reports.classify_outliers, reports.RELABELLED_VIDEOS_SQL),
    "outlier_slice": (reports.outlier_slice, reports.VIRAL_VIDEOS_SQL),
    "class_counts": (reports.class_counts, reports.STORED_CLASS_COUNTS_SQL),
    "monthly_evolution": (reports.monthly_evolution, reports.MONTHLY_PEAKS_SQL),
    "weekly_peaks": (reports.weekly_peaks, reports.WEEKLY_PEAKS_SQL),
    "weekly_growth": (reports.weekly_growth, reports.WEEKLY_GROWTH_SQL),
    "weekly_uploads": (reports.weekly_uploads, reports.WEEKLY_UPLOADS_SQL),
    "cadence_vs_growth": (reports.cadence_vs_growth, reports.CADENCE_VS_GROWTH_SQL),
    "growth_since_start": (reports.growth_since_start, reports.GROWTH_SINCE_START_SQL),
    "monthly_activity": (reports.monthly_activity, reports.MONTHLY_ACTIVITY_SQL),
    "month_over_month": (reports.month_over_month, reports.MONTH_OVER_MONTH_SQL),
    "year_over_year": (reports.year_over_year, reports.YEAR_OVER_YEAR_SQL),
    "annual_growth": (reports.annual_growth, reports.ANNUAL_GROWTH_SQL),
    "growth_indicators": (reports.growth_indicators, reports.MARCH_2025_GROWTH_SQL),
    "engagement_change_pp": (reports.engagement_change_pp, reports.MONTHLY_ENGAGEMENT_CHANGE_SQL),
    "channel_scorecard": (reports.channel_scorecard, reports.CHANNEL_SCORECARD_SQL),
    "overall_kpis": (reports.overall_kpis, reports.NICHE_KPIS_SQL),
    "channel_dimension": (reports.channel_dimension, reports.CHANNEL_DIMENSION_SQL),
    "calendar_dimension": (reports.calendar_dimension, reports.CALENDAR_DIMENSION_SQL),
    "star_join": (reports.star_join, reports.STAR_JOIN_SQL),
    "slice_period": (reports.slice_period, reports.FIRST_HALF_2025_SQL),
    "content_performance": (reports.content_performance, reports.CONTENT_BY_ENGAGEMENT_SQL),
    "publishing_heatmap": (reports.publishing_heatmap, reports.PUBLISHING_HEATMAP_SQL),
    "best_publish_slots": (reports.best_publish_slots, reports.BEST_THREE_SLOTS_BY_VIEWS_SQL),
    "channel_rank_movement": (reports.channel_rank_movement, reports.RUN_RANK_MOVEMENT_SQL),
    "quarantined_videos": (transform.quarantined_videos, transform.QUARANTINED_ROWS_SQL),
    "rejected_responses": (extract.rejected_responses, extract.REJECTED_RESPONSES_SQL),
    "rows_where_equals": (explore.rows_where_equals, explore.ASTROLABIO_VIDEOS_SQL),
    "title_contains": (explore.title_contains, explore.TITLES_WITH_MISTERIO_SQL),
    "page_of_rows": (explore.page_of_rows, explore.THIRD_PAGE_BY_VIEWS_SQL),
    "sample_entities": (explore.sample_entities, explore.SEEDED_SAMPLE_SQL),
    "split_responses": (extract.split_responses, extract.MARKED_RESPONSES_SQL),
    "parse_channel_responses": (extract.parse_channel_responses, extract.CHANNEL_ROWS_SQL),
    "parse_playlist_pages": (extract.parse_playlist_pages, extract.PLAYLIST_ENTRIES_SQL),
    "latest_uploads_per_channel": (extract.latest_uploads_per_channel, extract.KEPT_ENTRIES_SQL),
    "video_id_batches": (extract.video_id_batches, extract.LOOKUP_BATCHES_SQL),
    "parse_video_responses": (extract.parse_video_responses, extract.VIDEO_RECORDS_SQL),
    "extract_video_batch": (extract.extract_video_batch, extract.EXTRACTED_VIDEO_BATCH_SQL),
    "extract_channel_snapshots": (extract.extract_channel_snapshots, extract.CHANNEL_RUN_SNAPSHOTS_SQL),
    "resume_fetch": (extract.resume_fetch, extract.SENDABLE_REQUESTS_SQL),
    "json_key_profile": (extract.json_key_profile, extract.JSON_KEY_PROFILE_SQL),
    "entity_fields": (entities.entity_fields, entities.ENTITY_FIELDS_SQL),
    "entity_stats": (entities.entity_stats, entities.ENTITY_STAT_ROWS_SQL),
    "entity_abilities": (entities.entity_abilities, entities.ENTITY_ABILITY_ROWS_SQL),
    "entity_stat_map": (entities.entity_stat_map, entities.LAST_WINS_STAT_MAP_SQL),
    "hidden_abilities": (entities.hidden_abilities, entities.HIDDEN_ABILITY_NAMES_SQL),
    "tree_bfs": (entities.tree_bfs, entities.TREE_BREADTH_FIRST_SQL),
    "tree_dfs": (entities.tree_dfs, entities.TREE_PRE_ORDER_SQL),
    "tree_shape_stats": (entities.tree_shape_stats, entities.TREE_SHAPES_SQL),
    "entity_lineage": (entities.entity_lineage, entities.ENTITY_TREE_DEPTHS_SQL),
}

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_its_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    query, sql = CASES[name]
    assert_same(query(spark, data_dir), duck(data_dir), sql)
