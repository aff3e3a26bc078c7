"""Physical plans: no cross products, no row-at-a-time Python, filters and
column pruning reach the Parquet scan."""

from __future__ import annotations

import pytest

from floodlake.plans import floods, grid, scenes, stations, training, weather


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [weather.anchored_window_means, weather.sort_series, floods.archive_floods, floods.monitor_floods,
        floods.flood_catalog, training.event_weather_join, training.nearest_date_join, grid.grid_weather,
        grid.nearest_grid_join, stations.nearest_stations, scenes.scene_search, scenes.weekly_scene_counts]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cross_product_or_python_rows(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    text = plan_text(stations.station_daily_series(spark, sf0001))
    assert "PushedFilters: [IsNotNull(station_id), IsNotNull(date), EqualTo(station_id,W000000)" in text
    assert "ReadSchema: struct<station_id:string,date:date,tavg:double,prcp:double,rhum:double>" in text


def test_site_cells_are_picked_before_the_grid_is_aggregated(spark, sf0001):
    text = plan_text(grid.grid_align_join(spark, sf0001))
    # plans print the last step first, so what comes later in the text runs earlier
    assert text.index("HashAggregate") < text.index("LeftSemi") < text.index("FileScan parquet")
    assert text.count("FileScan parquet") == 1


def test_shared_inputs_are_read_once(spark, sf0001):
    assert plan_text(training.event_weather_join(spark, sf0001)).count("FileScan parquet") <= 2
    assert "FileScan parquet" not in plan_text(training.nearest_date_join(spark, sf0001))


def test_anchored_windows_pre_aggregate_before_the_shuffle(spark, sf0001):
    text = plan_text(weather.anchored_window_means(spark, sf0001))
    assert "partial_sum" in text or "partial_count" in text
