"""Reference DuckDB SQL for the shop queries, used by the tests to compute expected results."""

from tillway.functions.sql import (
    ARRIVAL_TIME,
    EVENT_TIME,
    bucket_start,
    format_thousands,
    gap_filled_series,
    select_with_parsed_timestamps,
)

PARSED_TRANSACTIONS = select_with_parsed_timestamps("shop_transactions")

REVENUE = "coalesce(sum(price) FILTER (NOT isnan(price)), 0)"

KPI_COLUMNS = f"""
    count(*) AS total_transactions, {REVENUE} AS total_revenue,
    avg(price) FILTER (NOT isnan(price)) AS avg_transaction,
    count(DISTINCT [city]) AS cities_covered"""

KPIS = f"SELECT {KPI_COLUMNS} FROM shop_transactions"

LABELLED_KPIS = f"""
SELECT *, {format_thousands("total_transactions")} AS transactions_label,
       'Rp ' || {format_thousands("total_revenue")} AS revenue_label,
       'Rp ' || {format_thousands("avg_transaction")} AS avg_label
FROM ({KPIS})"""

KPIS_BY_CITY = f"""
SELECT false AS all_cities, city, {KPI_COLUMNS}
FROM shop_transactions WHERE city IS NOT NULL GROUP BY city
UNION ALL SELECT true, NULL, * FROM ({KPIS})"""

CITY_LIST = """
SELECT row_number() OVER (ORDER BY city)::INT AS row_no, city
FROM shop_transactions WHERE city IS NOT NULL GROUP BY city"""

PRODUCT_REVENUE = f"""
SELECT row_number() OVER (ORDER BY {REVENUE}, product)::INT AS rank_no, product,
       {REVENUE} AS revenue
FROM shop_transactions WHERE product IS NOT NULL GROUP BY product"""

CITY_REVENUE_SHARE = f"""
SELECT row_number() OVER (ORDER BY city)::INT AS row_no, city, {REVENUE} AS revenue,
       revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share
FROM shop_transactions WHERE city IS NOT NULL GROUP BY city"""

BREAKDOWNS = f"""
SELECT 'city' AS breakdown, city AS label, revenue, revenue_share FROM ({CITY_REVENUE_SHARE})
UNION ALL SELECT 'product', product, revenue, NULL FROM ({PRODUCT_REVENUE})"""

REVENUE_TREND = gap_filled_series(PARSED_TRANSACTIONS, 10, REVENUE, "revenue")

REVENUE_PER_CITY_AND_BUCKET = f"""
SELECT city, {bucket_start(10)} AS bucket_start, count(*) AS transaction_count, {REVENUE} AS revenue
FROM ({PARSED_TRANSACTIONS}) WHERE "timestamp" IS NOT NULL GROUP BY city, bucket_start"""

_NEWEST_FIRST = '"timestamp" DESC, user_id, product, price, city'

LATEST_TRANSACTIONS = f"""
SELECT row_number() OVER (ORDER BY {_NEWEST_FIRST})::INT AS row_no, * EXCLUDE (arrived_at)
FROM ({PARSED_TRANSACTIONS}) QUALIFY row_no <= 20"""

LATEST_PER_CITY = f"""
SELECT city, row_number() OVER (PARTITION BY city ORDER BY {_NEWEST_FIRST})::INT AS row_no,
       user_id, product, price, "timestamp"
FROM ({PARSED_TRANSACTIONS}) WHERE city IS NOT NULL QUALIFY row_no <= 20"""

INVALID_TIMESTAMPS = f"""
SELECT "timestamp" AS bad_timestamp, count(*) AS row_count, min({ARRIVAL_TIME}) AS first_arrived_at
FROM shop_transactions WHERE "timestamp" IS NOT NULL AND ({EVENT_TIME}) IS NULL
GROUP BY bad_timestamp"""

_ONE_CITY = f"SELECT * FROM ({PARSED_TRANSACTIONS}) WHERE city = 'Teluvara'"

CITY_REPORT = f"""
SELECT 'kpi' AS section,
       unnest(['total_transactions', 'total_revenue', 'avg_transaction', 'cities_covered'])
           AS label,
       NULL::TIMESTAMP AS bucket_start,
       unnest([total_transactions, total_revenue, avg_transaction, cities_covered]) AS amount
FROM (SELECT {KPI_COLUMNS} FROM ({_ONE_CITY}))
UNION ALL
SELECT 'product', product, NULL, {REVENUE}
FROM ({_ONE_CITY}) WHERE product IS NOT NULL GROUP BY product
UNION ALL
SELECT 'trend', NULL, * FROM ({gap_filled_series(_ONE_CITY, 10, REVENUE, "revenue")})"""

_ROWS_PER_CITY_FILTER = f"""
SELECT true AS all_cities, NULL::VARCHAR AS chosen_city, * FROM ({PARSED_TRANSACTIONS})
UNION ALL SELECT false, city, * FROM ({PARSED_TRANSACTIONS}) WHERE city IS NOT NULL"""

LATEST_PER_CITY_FILTER = f"""
SELECT all_cities, chosen_city,
       row_number() OVER (PARTITION BY chosen_city ORDER BY {_NEWEST_FIRST})::INT AS row_no,
       user_id, product, price, city, "timestamp"
FROM ({_ROWS_PER_CITY_FILTER}) QUALIFY row_no <= 20"""

METRICS_PER_CITY_FILTER = f"""
SELECT all_cities, city, 'kpi' AS section,
       unnest(['total_transactions', 'total_revenue', 'avg_transaction', 'cities_covered'])
           AS label,
       unnest([total_transactions, total_revenue, avg_transaction, cities_covered]) AS amount,
       NULL::INT AS rank_no
FROM ({KPIS_BY_CITY})
UNION ALL
SELECT all_cities, chosen_city, 'product', product, {REVENUE},
       row_number() OVER (PARTITION BY chosen_city ORDER BY {REVENUE}, product)::INT
FROM ({_ROWS_PER_CITY_FILTER}) WHERE product IS NOT NULL GROUP BY all_cities, chosen_city, product"""

REVENUE_CHARTS = f"""
SELECT true AS all_cities, NULL::VARCHAR AS city, * FROM ({REVENUE_TREND})
UNION ALL
SELECT false, 'Teluvara', * FROM ({gap_filled_series(_ONE_CITY, 10, REVENUE, "revenue")})"""

SHOPPER_VISITS = f"""
WITH paused AS (
    SELECT *, epoch_us("timestamp") - lag(epoch_us("timestamp"))
              OVER (PARTITION BY user_id ORDER BY "timestamp") > 1800 * 1000000 AS opens
    FROM ({PARSED_TRANSACTIONS}) WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY "timestamp") AS visit_no
    FROM paused)
SELECT user_id, min("timestamp") AS visit_start, max("timestamp") AS visit_end,
       count(*) AS transaction_count, {REVENUE} AS revenue
FROM numbered GROUP BY user_id, visit_no"""
