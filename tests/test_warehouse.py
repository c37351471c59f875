"""Warehouse marts and dashboards against their SQL statements, on regular and odd rows."""

from __future__ import annotations

import pytest

from millrace.plans import warehouse as W
from oracle import assert_same

CASES = [
    (W.daily_quality, W.DAILY_QUALITY_SQL, True),
    (W.overview_kpis, W.OVERVIEW_KPIS_SQL, True),
    (W.temperature_distribution, W.TEMPERATURE_DISTRIBUTION_SQL, True),
    (W.sensor_kpis, W.SENSOR_KPIS_SQL, True),
    (W.hourly_temperature, W.HOURLY_TEMPERATURE_SQL, True),
    (W.location_distribution, W.LOCATION_DISTRIBUTION_SQL, True),
    (W.quality_kpis, W.QUALITY_KPIS_SQL, True),
    (W.anomalies_by_sensor, W.ANOMALIES_BY_SENSOR_SQL, True),
    (W.completeness_split, W.COMPLETENESS_SPLIT_SQL, False),
    (W.temperature_category_stats, W.TEMPERATURE_CATEGORY_STATS_SQL, True),
    (W.hourly_sensor_pattern, W.HOURLY_SENSOR_PATTERN_SQL, True),
    (W.sensor_time_series, W.SENSOR_TIME_SERIES_SQL, False),
    (W.distinct_sensors, W.DISTINCT_SENSORS_SQL, True),
    (W.recent_sensor_stats, W.RECENT_SENSOR_STATS_SQL, True),
    (W.time_bucket_stats, W.TIME_BUCKET_STATS_SQL, True),
    (W.hourly_volume, W.HOURLY_VOLUME_SQL, True),
    (W.location_comparison, W.LOCATION_COMPARISON_SQL, True),
    (W.available_in_tier, W.AVAILABLE_IN_TIER_SQL, False),
    (W.product_kpis, W.PRODUCT_KPIS_SQL, True),
    (W.price_tier_summary, W.PRICE_TIER_SUMMARY_SQL, True),
    (W.stock_status_summary, W.STOCK_STATUS_SUMMARY_SQL, True),
    (W.category_breakdown, W.CATEGORY_BREAKDOWN_SQL, True),
    (W.inventory_summary, W.INVENTORY_SUMMARY_SQL, True),
    (W.price_range_summary, W.PRICE_RANGE_SUMMARY_SQL, True),
    (W.inventory_value_by_category, W.INVENTORY_VALUE_BY_CATEGORY_SQL, True),
    (W.products_by_price, W.PRODUCTS_BY_PRICE_SQL, False),
    (W.recent_load_summary, W.RECENT_LOAD_SUMMARY_SQL, True),
    (W.raw_processing_status, W.RAW_PROCESSING_STATUS_SQL, True),
    (W.zone_funnel, W.ZONE_FUNNEL_SQL, True),
    (W.rejection_reason_share, W.REJECTION_REASON_SHARE_SQL, True),
    (W.sensor_fact_build, W.SENSOR_FACT_BUILD_SQL, False),
    (W.product_dimension_build, W.PRODUCT_DIMENSION_BUILD_SQL, False),
    (W.sensor_daily_rollup, W.SENSOR_DAILY_ROLLUP_SQL, True),
    (W.equipment_sensor_health, W.EQUIPMENT_SENSOR_HEALTH_SQL, True),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, fn, sql, ordered):
    assert_same(fn(spark, small_dir), sql, small_dir, ordered)


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql, ordered):
    assert_same(fn(spark, odd_dir), sql, odd_dir, ordered)


def test_latest_readings_is_top_of_time_order(spark, small_dir):
    top = W.latest_readings(spark, small_dir).collect()
    assert len(top) == 10
    keys = [(r.reading_timestamp, r.sensor_id) for r in top]
    assert keys == sorted(keys, key=lambda k: (-k[0].timestamp(), k[1]))


def test_approx_distinct_sensors_close_to_exact(spark, mid_dir):
    from oracle import run_sql
    approx = {r.hour: (r.approx_sensors, r.readings)
              for r in W.approx_hourly_distinct_sensors(spark, mid_dir).collect()}
    _, exact = run_sql("SELECT date_trunc('hour', time AT TIME ZONE 'UTC') AS h, "
                       "count(DISTINCT sensor_id), count(*) FROM sensor_readings GROUP BY 1",
                       mid_dir)
    assert len(approx) == len(exact)
    for h, n, rows in exact:
        got, got_rows = approx[h]
        assert got_rows == rows
        assert abs(got - n) <= max(1, 0.15 * n)


def test_sensor_filter_is_exact(spark, small_dir):
    one = W.sensor_kpis(spark, small_dir, sensor="sensor_0000001").first()
    none = W.sensor_kpis(spark, small_dir, sensor="SENSOR_0000001").first()
    assert one.total_readings > 0 and none.total_readings == 0


def test_dashboards_agree_before_and_after_the_fact_is_published(spark, mid_dir):
    before = W.daily_quality(spark, mid_dir).collect()
    kpis = W.quality_kpis(spark, mid_dir).collect()
    W.sensor_fact_build(spark, mid_dir)
    assert W.daily_quality(spark, mid_dir).collect() == before
    assert W.quality_kpis(spark, mid_dir).collect() == kpis
