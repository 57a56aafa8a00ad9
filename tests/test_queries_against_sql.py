"""Check each exact query against its reference SQL on small, edge-case and empty datasets."""

from functools import partial

import pytest

from tests.activity import recorded
from tests.comparing import assert_matches_sql
from tillway.commands import QUERIES
from tillway.crossfeed import queries as crossfeed
from tillway.crossfeed import sql as crossfeed_sql
from tillway.plans.execution import run_concurrently, session_setting
from tillway.sales import queries as sales
from tillway.sales import sql as sales_sql
from tillway.shop import queries as shop
from tillway.shop import sql as shop_sql
from tillway.trips import queries as trips
from tillway.trips import sql as trips_sql

REFERENCE_SQL = {
    sales.sales_clean: sales_sql.CLEAN_SALES,
    sales.sales_cleaning_audit: sales_sql.CLEANING_AUDIT,
    sales.sales_reject_quarantine: sales_sql.REJECTED_SALES,
    sales.sales_total_revenue: sales_sql.TOTAL_REVENUE,
    sales.sales_category_revenue: sales_sql.CATEGORY_REVENUE,
    sales.sales_product_quantity: sales_sql.PRODUCT_QUANTITY,
    sales.sales_top_products: sales_sql.TOP_PRODUCTS,
    sales.sales_top_products_per_category: sales_sql.TOP_PRODUCTS_PER_CATEGORY,
    sales.sales_customer_average: sales_sql.CUSTOMER_AVERAGE,
    sales.sales_daily_category_revenue: sales_sql.DAILY_CATEGORY_REVENUE,
    sales.sales_category_partition_read: sales_sql.PHOTO_AND_VIDEO_SALES,
    sales.sales_serving_job: sales_sql.SERVING_KPIS,
    sales.sales_category_chart_job: sales_sql.CATEGORY_RANKING,
    sales.sales_incremental_merge: sales_sql.MERGED_SALES,
    sales.sales_customer_retention: sales_sql.CUSTOMER_RETENTION,
    sales.sales_products_bought_together: sales_sql.PRODUCT_PAIRS,
    sales.sales_curated_refresh: sales_sql.REFRESHED_CUSTOMERS,
    shop.transaction_kpis: shop_sql.KPIS,
    shop.transaction_kpis_by_city: shop_sql.KPIS_BY_CITY,
    shop.transaction_city_list: shop_sql.CITY_LIST,
    shop.transaction_product_revenue: shop_sql.PRODUCT_REVENUE,
    shop.transaction_city_revenue_share: shop_sql.CITY_REVENUE_SHARE,
    shop.transaction_revenue_trend: shop_sql.REVENUE_TREND,
    shop.transaction_latest: shop_sql.LATEST_TRANSACTIONS,
    shop.transaction_latest_per_city: shop_sql.LATEST_PER_CITY,
    shop.transaction_strict_time_check: shop_sql.INVALID_TIMESTAMPS,
    shop.transaction_report_job: shop_sql.LABELLED_KPIS,
    shop.transaction_city_report_job: shop_sql.CITY_REPORT,
    shop.live_transaction_kpis: shop_sql.KPIS,
    shop.live_transaction_breakdowns: shop_sql.BREAKDOWNS,
    shop.live_transaction_latest: shop_sql.LATEST_PER_CITY_FILTER,
    shop.live_revenue_chart_series: shop_sql.REVENUE_CHARTS,
    shop.live_shopper_visits: shop_sql.SHOPPER_VISITS,
    shop.live_transaction_report_job: shop_sql.METRICS_PER_CITY_FILTER,
    shop.live_revenue_trend: shop_sql.REVENUE_PER_CITY_AND_BUCKET,
    trips.trip_kpis: trips_sql.KPIS,
    trips.trip_kpis_by_location: trips_sql.KPIS_BY_LOCATION,
    trips.trip_peak_hour_profile: trips_sql.PEAK_HOUR_PROFILE,
    trips.trip_fare_per_location: trips_sql.FARE_PER_LOCATION,
    trips.trip_vehicle_distribution: trips_sql.VEHICLE_DISTRIBUTION,
    trips.trip_traffic_per_minute: trips_sql.TRAFFIC_PER_MINUTE,
    trips.trip_mobility_trend: trips_sql.MOBILITY_TREND,
    trips.trip_alerts: trips_sql.ALERTS,
    trips.trip_fare_anomalies: trips_sql.FARE_ANOMALIES,
    trips.trip_anomaly_rates: trips_sql.ANOMALY_RATES,
    trips.trip_congestion_episodes: trips_sql.CONGESTION_EPISODES,
    trips.trip_latest: trips_sql.LATEST_TRIPS,
    trips.trip_latest_anomalies: trips_sql.LATEST_ANOMALIES,
    trips.trip_recent_fare_series: trips_sql.RECENT_FARE_SERIES,
    trips.trip_recent_breakdowns: trips_sql.RECENT_BREAKDOWNS,
    trips.trip_fare_series_downsample: trips_sql.DOWNSAMPLED_FARES,
    trips.trip_fare_threshold_fit: trips_sql.FARE_THRESHOLDS,
    trips.trip_fare_model: trips_sql.FARE_MODELS,
    trips.trip_id_collisions: trips_sql.ID_COLLISIONS,
    trips.trip_ingest_quarantine: trips_sql.MESSAGE_OUTCOMES,
    trips.trip_report_job: trips_sql.HEADLINE,
    trips.trip_daily_summary_upsert: trips_sql.DAILY_SUMMARY,
    trips.live_trip_kpis: trips_sql.KPIS,
    trips.live_trip_breakdowns: trips_sql.BREAKDOWNS,
    trips.live_trip_alerts: trips_sql.ALERTS,
    trips.live_location_hour_alerts: trips_sql.LOCATION_HOUR_ALERTS,
    trips.live_location_status: trips_sql.LOCATION_STATUS,
    trips.live_traffic_per_minute: trips_sql.TRAFFIC_PER_MINUTE,
    trips.live_mobility_trend: trips_sql.MOBILITY_TREND,
    trips.live_mobility_closed_windows: trips_sql.CLOSED_WINDOWS,
    trips.live_recent_trips: trips_sql.RECENT_TRIPS,
    trips.live_fare_anomalies: trips_sql.ARRIVED_ANOMALIES,
    trips.live_trip_report_job: trips_sql.RECENT_PANELS,
    trips.live_trip_dedup: trips_sql.DISTINCT_TRIPS,
    trips.live_fare_model_scoring: trips_sql.OVERPRICED_TRIPS,
    crossfeed.product_revenue_both_channels: crossfeed_sql.REVENUE_BY_CHANNEL,
    crossfeed.city_revenue_and_mobility: crossfeed_sql.DAILY_CITY_METRICS,
    crossfeed.ingest_delay_by_hour: crossfeed_sql.INGEST_DELAYS,
}

QUERIES_WITHOUT_REFERENCE_SQL = [
    query for query in QUERIES.values() if query not in REFERENCE_SQL
]

TIMEZONE_SENSITIVE_QUERIES = [
    shop.transaction_revenue_trend,
    trips.trip_peak_hour_profile,
    trips.trip_daily_summary_upsert,
    trips.live_location_hour_alerts,
    trips.live_mobility_closed_windows,
    crossfeed.city_revenue_and_mobility,
    crossfeed.ingest_delay_by_hour,
]


def by_name(query) -> str:
    return query.__name__


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=by_name)
def test_query_matches_reference_sql(spark, small_data, odd_data, empty_data, query):
    def check(data_dir: str) -> None:
        assert_matches_sql(
            query(spark.newSession(), data_dir), REFERENCE_SQL[query], data_dir
        )

    with recorded(spark) as activity:
        run_concurrently(
            spark,
            *(partial(check, data) for data in (small_data, odd_data, empty_data))
        )
    assert activity.plans
    assert activity.unscalable_operators == []


@pytest.mark.parametrize("query", QUERIES_WITHOUT_REFERENCE_SQL, ids=by_name)
def test_query_without_reference_sql_handles_edge_cases_and_empty_tables(
    spark, odd_data, empty_data, query
):
    with recorded(spark) as activity:
        edge_case_df = query(spark, odd_data)
        empty_df = query(spark, empty_data)
        edge_case_df.collect()
        assert empty_df.collect() == []
    assert empty_df.dtypes == edge_case_df.dtypes
    assert activity.unscalable_operators == []


@pytest.mark.parametrize("query", TIMEZONE_SENSITIVE_QUERIES, ids=by_name)
def test_result_is_independent_of_session_timezone(spark, odd_data, query):
    with session_setting(spark, "spark.sql.session.timeZone", "Asia/Kathmandu"):
        assert_matches_sql(query(spark, odd_data), REFERENCE_SQL[query], odd_data)
