"""DuckDB reference SQL that the tests use to verify the cross-feed queries."""

from tillway.sales.sql import CLEAN_SALES
from tillway.shop.sql import PARSED_TRANSACTIONS, REVENUE
from tillway.trips.sql import FARE_SUM, PARSED_TRIPS, TIMED_TRIPS

REVENUE_BY_CHANNEL = f"""
SELECT product, count(*) FILTER (is_sale) AS sale_rows,
       coalesce(sum(total_amount), 0) AS sales_revenue, count(*) FILTER (NOT is_sale) AS shop_rows,
       {REVENUE} AS shop_revenue, sales_revenue + shop_revenue AS total_revenue
FROM (SELECT product, true AS is_sale, total_amount, NULL AS price FROM ({CLEAN_SALES})
      UNION ALL SELECT product, false, NULL, price FROM shop_transactions)
WHERE product IS NOT NULL GROUP BY product"""

DAILY_CITY_METRICS = f"""
SELECT city, "timestamp"::DATE AS event_date, count(*) FILTER (NOT is_trip) AS transaction_count,
       {REVENUE} AS revenue, count(*) FILTER (is_trip) AS trip_count, {FARE_SUM} AS total_fare
FROM (SELECT city, "timestamp", false AS is_trip, price, NULL AS fare FROM ({PARSED_TRANSACTIONS})
      UNION ALL SELECT location, "timestamp", true, NULL, fare FROM ({TIMED_TRIPS}))
WHERE city IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY city, event_date"""

INGEST_DELAYS = f"""
WITH arrivals AS (
    SELECT 'trips' AS feed, "timestamp", arrived_at FROM ({PARSED_TRIPS})
    UNION ALL SELECT 'shop_transactions', "timestamp", arrived_at FROM ({PARSED_TRANSACTIONS})),
delays AS (
    SELECT *, floor((epoch_us(arrived_at) - epoch_us("timestamp")) / 1e6)::BIGINT AS delay
    FROM arrivals)
SELECT feed, date_trunc('hour', arrived_at) AS hour_start, count(*) AS row_count,
       count(*) - count(delay) AS invalid_rows, count(*) FILTER (delay < 0) AS early_rows,
       count(*) FILTER (delay > 600) AS late_rows, quantile_disc(delay, 0.5) AS median_delay,
       max(delay) AS max_delay
FROM delays GROUP BY feed, hour_start"""
