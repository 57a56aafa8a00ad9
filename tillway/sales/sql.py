"""Reference DuckDB SQL for the sales queries, used by the tests to compute expected results."""

VALID_DATE = r"""coalesce(
    regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}')
    AND try_cast(transaction_date AS DATE) >= DATE '0001-01-01', false)"""


def build_clean_sales_sql(source: str) -> str:
    """Build a query that selects valid, deduplicated sales from a raw table or subquery."""
    return f"""
    SELECT DISTINCT transaction_id, customer_id, product, category, price, quantity,
           try_cast(transaction_date AS DATE) AS transaction_date, price * quantity AS total_amount
    FROM {source}
    WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL
      AND price > 0 AND NOT isnan(price) AND quantity > 0 AND {VALID_DATE}"""


CLEAN_SALES = build_clean_sales_sql("raw_sales")

_WITH_CLEAN = f"WITH clean AS ({CLEAN_SALES})"

_WITH_BOTH_EXPORTS = f"""{_WITH_CLEAN},
added AS ({build_clean_sales_sql("raw_sales_delta")} EXCEPT SELECT * FROM clean),
merged AS (SELECT *, false AS is_new FROM clean UNION ALL SELECT *, true FROM added)"""

CLEANING_AUDIT = f"""{_WITH_CLEAN}
SELECT raw_count, clean_count, raw_count - clean_count AS removed_count
FROM (SELECT (SELECT count(*) FROM raw_sales) AS raw_count, count(*) AS clean_count FROM clean)"""

REJECTED_SALES = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id, customer_id, product, category,
                                              price, quantity, transaction_date) AS copy_no
    FROM raw_sales),
judged AS (
    SELECT * EXCLUDE (copy_no), CASE
        WHEN copy_no > 1 THEN 'duplicate'
        WHEN transaction_id IS NULL OR customer_id IS NULL OR price IS NULL OR quantity IS NULL
             OR isnan(price) THEN 'missing_value'
        WHEN price <= 0 OR quantity <= 0 THEN 'not_positive'
        WHEN NOT {VALID_DATE} THEN 'bad_date' END AS reason
    FROM numbered)
SELECT * FROM judged WHERE reason IS NOT NULL"""

TOTAL_REVENUE = f"{_WITH_CLEAN} SELECT sum(total_amount) AS total_revenue FROM clean"

CATEGORY_REVENUE = f"""{_WITH_CLEAN}
SELECT category, sum(total_amount) AS total_revenue FROM clean GROUP BY category"""

CATEGORY_RANKING = f"""{_WITH_CLEAN}
SELECT row_number() OVER (ORDER BY sum(total_amount) DESC, category NULLS LAST)::INT AS rank_no,
       category, sum(total_amount) AS revenue
FROM clean GROUP BY category"""

PRODUCT_QUANTITY = f"""{_WITH_CLEAN}
SELECT product, sum(quantity)::BIGINT AS total_quantity FROM clean GROUP BY product"""

_PRODUCT_RANKING = f"""
SELECT row_number() OVER (ORDER BY total_quantity DESC, product NULLS LAST)::INT AS rank_no, *
FROM ({PRODUCT_QUANTITY})"""

TOP_PRODUCTS = f"{_PRODUCT_RANKING} QUALIFY rank_no <= 5"

TOP_PRODUCTS_PER_CATEGORY = f"""{_WITH_CLEAN},
totals AS (
    SELECT category, product, sum(quantity)::BIGINT AS total_quantity, sum(total_amount) AS revenue
    FROM clean GROUP BY category, product)
SELECT category,
       row_number() OVER (PARTITION BY category
                          ORDER BY total_quantity DESC, product NULLS LAST)::INT AS rank_no,
       product, total_quantity, revenue,
       revenue / sum(revenue) OVER (PARTITION BY category) AS revenue_share
FROM totals QUALIFY rank_no <= 5"""

CUSTOMER_AVERAGE = f"""{_WITH_CLEAN}
SELECT customer_id, avg(total_amount) AS avg_transaction_value FROM clean GROUP BY customer_id"""

DAILY_CATEGORY_REVENUE = f"""{_WITH_CLEAN},
calendar AS (
    SELECT category, unnest((SELECT generate_series(min(transaction_date), max(transaction_date),
                                                    INTERVAL 1 DAY) FROM clean))::DATE AS sale_date
    FROM (SELECT DISTINCT category FROM clean))
SELECT calendar.category, sale_date, count(total_amount) AS sale_rows,
       coalesce(sum(total_amount), 0) AS revenue
FROM calendar LEFT JOIN clean
  ON calendar.category IS NOT DISTINCT FROM clean.category AND sale_date = transaction_date
GROUP BY calendar.category, sale_date"""

PHOTO_AND_VIDEO_SALES = (
    f"{_WITH_CLEAN} SELECT * FROM clean WHERE category = 'Photo/Video'"
)

SERVING_KPIS = f"""
SELECT 'total_revenue' AS kpi, NULL::VARCHAR AS label, total_revenue AS kpi_value,
       NULL::INT AS rank_no
FROM ({TOTAL_REVENUE})
UNION ALL
SELECT 'top_products', product, total_quantity, rank_no
FROM ({_PRODUCT_RANKING}) WHERE rank_no <= 10
UNION ALL
SELECT 'category_revenue', category, revenue, rank_no FROM ({CATEGORY_RANKING})
UNION ALL
SELECT 'avg_transaction', customer_id, avg_transaction_value, NULL FROM ({CUSTOMER_AVERAGE})"""

MERGED_SALES = f"{_WITH_BOTH_EXPORTS} SELECT * FROM merged"

REFRESHED_CUSTOMERS = f"""{_WITH_BOTH_EXPORTS}
SELECT customer_id, count(*) AS sale_rows, avg(total_amount) AS avg_transaction_value,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM merged GROUP BY customer_id"""

CUSTOMER_RETENTION = f"""{_WITH_CLEAN},
dated AS (
    SELECT *, date_trunc('month', transaction_date)::DATE AS sale_month,
           min(date_trunc('month', transaction_date)::DATE) OVER (PARTITION BY customer_id)
               AS cohort_month
    FROM clean),
grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers,
           unnest(generate_series(cohort_month, (SELECT max(sale_month) FROM dated),
                                  INTERVAL 1 MONTH))::DATE AS sale_month
    FROM dated GROUP BY cohort_month)
SELECT cohort_month, sale_month, cohort_customers, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_customers AS retention, coalesce(sum(total_amount), 0) AS revenue
FROM grid LEFT JOIN dated USING (cohort_month, sale_month)
GROUP BY cohort_month, sale_month, cohort_customers"""

PRODUCT_PAIRS = f"""{_WITH_CLEAN},
items AS (
    SELECT DISTINCT (transaction_id, customer_id, transaction_date) AS basket, product
    FROM clean WHERE product IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY product) AS baskets FROM items)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.product < b.product
GROUP BY a.product, b.product, a.baskets, b.baskets HAVING count(*) >= 2"""
