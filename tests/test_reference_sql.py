"""Every job that has reference SQL returns exactly what DuckDB computes from it."""

from __future__ import annotations

import pytest

from oracle import compare, duckdb_over
from floodlake.plans import dashboard, floods, grid, risk, scenes, stations, weather

CASES = [
    (weather.parse_timestamps, weather.PARSE_TIMESTAMP_SQL),
    (weather.drop_invalid_time, weather.DROP_INVALID_TIME_SQL),
    (weather.impute_constants, weather.IMPUTE_CONSTANTS_SQL),
    (weather.recode_cities, weather.RECODE_PASSTHROUGH_SQL),
    (weather.distinct_cities, weather.DISTINCT_VALUES_SQL),
    (weather.anchored_window_means, weather.ANCHORED_WINDOW_MEANS_SQL),
    (weather.weather_feature_rows, weather.WEATHER_FEATURE_TABLE_SQL),
    (weather.weather_feature_table, weather.WEATHER_FEATURE_TABLE_SQL),
    (weather.upsert_window_means, weather.KEYED_UPSERT_SQL),
    (weather.site_feature_means, weather.SITE_FEATURE_MEANS_SQL),
    (weather.sort_series, weather.SORT_SERIES_SQL),
    (weather.minmax_scale, weather.MINMAX_SCALE_SQL),
    (weather.describe_features, weather.DESCRIBE_FEATURES_SQL),
    (floods.point_in_polygon_join, floods.POINT_IN_POLYGON_JOIN_SQL),
    (floods.union_by_name, floods.UNION_BY_NAME_SQL),
    (floods.archive_floods, floods.ARCHIVE_FLOODS_SQL),
    (floods.coverage_check, floods.COVERAGE_CHECK_SQL),
    (floods.archive_floods_all, floods.ARCHIVE_FLOODS_ALL_SQL),
    (floods.clean_floods, floods.CLEAN_FLOODS_SQL),
    (floods.contains_filter, floods.CONTAINS_FILTER_SQL),
    (floods.coordinate_split, floods.COORDINATE_SPLIT_SQL),
    (floods.gazetteer_join, floods.GAZETTEER_JOIN_SQL),
    (floods.recode_default, floods.RECODE_DEFAULT_SQL),
    (floods.resolve_region, floods.RESOLVE_REGION_SQL),
    (floods.monitor_floods, floods.MONITOR_FLOODS_SQL),
    (floods.stage_counts, floods.STAGE_COUNTS_SQL),
    (floods.period_filter, floods.PERIOD_FILTER_SQL),
    (floods.duration_severity, floods.DURATION_SEVERITY_SQL),
    (floods.dedup_keep_first, floods.DEDUP_KEEP_FIRST_SQL),
    (floods.flood_catalog, floods.FLOOD_CATALOG_SQL),
    (floods.priority_merge, floods.PRIORITY_MERGE_SQL),
    (risk.daily_risk_panel, risk.DAILY_RISK_PANEL_SQL),
    (floods.value_counts, floods.VALUE_COUNTS_SQL),
    (floods.events_per_year, floods.EVENTS_PER_YEAR_SQL),
    (floods.flood_counts_by_state_year, floods.FLOOD_COUNTS_BY_STATE_YEAR_SQL),
    (floods.date_range, floods.DATE_RANGE_SQL),
    (floods.preview, floods.PREVIEW_SQL),
    (floods.date_parts, floods.DATE_PARTS_SQL),
    (floods.risk_label, floods.RISK_LABEL_SQL),
    (scenes.from_epoch_ms_query, scenes.FROM_EPOCH_MS_SQL),
    (scenes.weekly_scene_counts, scenes.WEEKLY_SCENE_COUNTS_SQL),
    (scenes.first_scene_per_region, scenes.FIRST_SCENE_PER_REGION_SQL),
    (scenes.scene_feature_table, scenes.SCENE_FEATURE_TABLE_SQL),
    (scenes.scene_metadata_bootstrap, scenes.SCENE_METADATA_BOOTSTRAP_SQL),
    (grid.convert_units, grid.CONVERT_UNITS_SQL),
    (grid.grid_scan, grid.GRID_SCAN_SQL),
    (grid.relative_humidity_query, grid.RELATIVE_HUMIDITY_SQL),
    (grid.nearest_grid_join, grid.NEAREST_GRID_JOIN_SQL),
    (grid.grid_align_join, grid.GRID_ALIGN_JOIN_SQL),
    (grid.grid_weather, grid.GRID_WEATHER_SQL),
    (stations.nearest_stations, stations.NEAREST_STATIONS_SQL),
    (stations.station_daily_series, stations.STATION_DAILY_SERIES_SQL),
    (dashboard.dashboard_export, dashboard.DASHBOARD_EXPORT_SQL),
    (dashboard.region_series, dashboard.REGION_SERIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    got = job(spark, data_dir).toPandas()
    want = duckdb_over(data_dir).execute(sql).df()
    problem = compare(got, want, rel=1e-7, abs_=1e-7)
    assert problem is None, problem
