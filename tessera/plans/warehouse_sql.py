"""Reference SQL (DuckDB dialect) for the warehouse queries.

``STAR`` builds the dimensions, the extract, the resolved rows and the
facts as CTEs; each statement selects from them.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2025-01-01 00:00:00'"

STAR = f"""
WITH loc AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY source_system, source_id) AS BIGINT) AS location_key, * FROM (
    SELECT address_id AS source_id, 'FILM' AS source_system, arg_min_null(address, customer_id) AS address,
           arg_min_null(city, customer_id) AS city, CAST(NULL AS VARCHAR) AS state_province,
           arg_min_null(postal_code, customer_id) AS postal_code, arg_min_null(country, customer_id) AS country
    FROM film_customers GROUP BY address_id
    UNION ALL
    SELECT customer_id, 'MUSIC', address, city, state, postal_code, country FROM music_customers
    WHERE address IS NOT NULL)),
cus AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY source_system, source_customer_id) AS BIGINT) AS customer_key, * FROM (
    SELECT customer_id AS source_customer_id, 'FILM' AS source_system, first_name, last_name, email,
           active = 1 AS active, CAST(create_date AS TIMESTAMP) AS create_date FROM film_customers
    UNION ALL
    SELECT customer_id, 'MUSIC', first_name, last_name, email, true, {AS_OF} FROM music_customers)),
prod AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY source_system, source_product_id, category_genre NULLS FIRST) AS BIGINT)
         AS product_key, * FROM (
    SELECT DISTINCT film_id AS source_product_id, 'FILM' AS source_system, 'FILM' AS product_type, title,
           category AS category_genre, CAST(NULL AS VARCHAR) AS artist_actor,
           CAST(release_year AS SMALLINT) AS release_year, language, CAST(NULL AS VARCHAR) AS media_type,
           CAST(rental_rate AS DECIMAL(10,2)) AS unit_price, CAST(length AS BIGINT) AS duration
    FROM film_catalog
    UNION ALL
    SELECT track_id, 'MUSIC', 'TRACK', name, genre, artist_name, NULL, NULL, media_type,
           CAST(unit_price AS DECIMAL(10,2)), CAST(milliseconds AS BIGINT) FROM music_tracks)),
ext AS (
  SELECT 'FILM' AS source_system, p.payment_id AS source_transaction_id, p.customer_id, p.film_id AS product_id,
         CAST(p.payment_date AS TIMESTAMP) AS transaction_date, 1 AS quantity,
         CAST(p.amount AS DECIMAL(10,2)) AS amount, fc.country
  FROM (SELECT * FROM film_payments QUALIFY row_number() OVER (PARTITION BY payment_id) = 1) p
  LEFT JOIN film_customers fc ON fc.customer_id = p.customer_id
  UNION ALL
  SELECT 'MUSIC', invoice_line_id, customer_id, track_id, CAST(invoice_date AS TIMESTAMP), CAST(quantity AS INTEGER),
         CAST(unit_price AS DECIMAL(10,2)), billing_country
  FROM (SELECT * FROM music_invoice_lines QUALIFY row_number() OVER (PARTITION BY invoice_line_id) = 1)),
res AS (
  SELECT e.*,
    CASE WHEN CAST(e.transaction_date AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2025-12-31'
         THEN CAST(strftime(CAST(e.transaction_date AS DATE), '%Y%m%d') AS INTEGER) END AS time_key,
    c.customer_key, pr.product_key, l.location_key
  FROM ext e
  LEFT JOIN (SELECT source_customer_id, source_system, MIN(customer_key) AS customer_key FROM cus GROUP BY ALL) c
    ON c.source_customer_id = e.customer_id AND c.source_system = e.source_system
  LEFT JOIN (SELECT source_product_id, source_system, MIN(product_key) AS product_key FROM prod GROUP BY ALL) pr
    ON pr.source_product_id = e.product_id AND pr.source_system = e.source_system
  LEFT JOIN (SELECT source_system, country, MIN(location_key) AS location_key FROM loc GROUP BY ALL) l
    ON l.source_system = e.source_system AND l.country = e.country),
facts AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY source_system, source_transaction_id) AS BIGINT) AS sales_fact_id,
         time_key, customer_key, product_key, location_key, source_system, source_transaction_id,
         transaction_date, quantity, amount
  FROM res WHERE time_key IS NOT NULL AND customer_key IS NOT NULL AND product_key IS NOT NULL
             AND location_key IS NOT NULL),
fwc AS (SELECT f.*, l.country, year(f.transaction_date) AS year FROM facts f JOIN loc l USING (location_key)),
yr AS (SELECT MAX(year(transaction_date)) AS last_year FROM facts)
"""


def _half_up(numerator: str, denominator: str, places: int, precision: int) -> str:
    """numerator / denominator rounded half up, exactly, for non-negative
    numerator; numerator must already be an integer count of 1/100."""
    scale = 10 ** places
    return (f"CAST(CAST((CAST({numerator} AS HUGEINT) * {2 * scale} + {denominator} * 100) // "
            f"(2 * {denominator} * 100) AS DECIMAL(38,0)) * CAST({1 / scale} AS DECIMAL({places + 1},{places})) "
            f"AS DECIMAL({precision},{places}))")


DIM_LOCATION_SQL = STAR + f"""
SELECT location_key, source_id, source_system, address, city, state_province, postal_code, country,
       CAST(NULL AS VARCHAR) AS region, {AS_OF} AS last_update FROM loc
"""

DIM_CUSTOMER_SQL = STAR + f"""
SELECT customer_key, source_customer_id, source_system, first_name, last_name, email, active, create_date,
       {AS_OF} AS last_update FROM cus
"""

DIM_PRODUCT_SQL = STAR + f"""
SELECT product_key, source_product_id, source_system, product_type, title, category_genre, artist_actor,
       release_year, language, media_type, unit_price, duration, {AS_OF} AS last_update FROM prod
"""

DIM_TIME_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS time_key, d AS full_date, dayname(d) AS day_of_week,
       day(d) AS day_num_in_month, dayofyear(d) AS day_num_in_year, month(d) AS month_num,
       strftime(d, '%b') AS month_name, quarter(d) AS quarter, year(d) AS year,
       dayofweek(d) IN (0, 6) AS weekend_flag, false AS holiday_flag
FROM (SELECT CAST(x AS DATE) AS d FROM generate_series(DATE '2000-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(x))
"""

SALES_EXTRACT_SQL = STAR + "SELECT * FROM ext"

SALES_FACTS_SQL = STAR + "SELECT * FROM facts"

SALES_REJECTS_SQL = STAR + """
SELECT source_system, source_transaction_id,
       CASE WHEN time_key IS NULL THEN 'time' WHEN customer_key IS NULL THEN 'customer'
            WHEN product_key IS NULL THEN 'product' ELSE 'location' END AS reason
FROM res WHERE time_key IS NULL OR customer_key IS NULL OR product_key IS NULL OR location_key IS NULL
"""

TIME_AGG_FACTS_SQL = STAR + """,
x AS (SELECT 1 AS ord, 'day' AS time_level, CAST(transaction_date AS DATE) AS start, country, source_system,
             customer_key, amount, quantity FROM fwc
      UNION ALL SELECT 2, 'month', CAST(date_trunc('month', transaction_date) AS DATE), country, source_system,
             customer_key, amount, quantity FROM fwc
      UNION ALL SELECT 3, 'quarter', CAST(date_trunc('quarter', transaction_date) AS DATE), country, source_system,
             customer_key, amount, quantity FROM fwc
      UNION ALL SELECT 4, 'year', CAST(date_trunc('year', transaction_date) AS DATE), country, source_system,
             customer_key, amount, quantity FROM fwc),
g AS (SELECT ord, time_level, CAST(strftime(start, '%Y%m%d') AS INTEGER) AS time_key, country, source_system,
             SUM(amount) AS rev, SUM(quantity) AS units, COUNT(*) AS n, MIN(amount) AS mina, MAX(amount) AS maxa,
             MIN(quantity) AS minq, MAX(quantity) AS maxq, COUNT(DISTINCT customer_key) AS cc
      FROM x GROUP BY ALL)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ord, time_key, country, source_system) AS BIGINT) AS time_agg_key,
       time_key, time_level, country, source_system, CAST(rev AS DECIMAL(20,2)) AS total_revenue,
       CAST(units AS BIGINT) AS total_units_sold,
       """ + _half_up("rev * 100", "n", 4, 20) + """ AS avg_revenue_per_transaction,
       mina AS min_revenue_per_transaction, maxa AS max_revenue_per_transaction,
       """ + _half_up("units * 100", "n", 4, 20) + """ AS avg_units_per_transaction,
       minq AS min_units_per_transaction, maxq AS max_units_per_transaction,
       cc AS customer_count, n AS transaction_count
FROM g
"""

SALES_WIDE_SQL = STAR + """
SELECT f.sales_fact_id, f.source_system, f.source_transaction_id, CAST(f.transaction_date AS DATE) AS full_date,
       year(f.transaction_date) AS year, quarter(f.transaction_date) AS quarter,
       month(f.transaction_date) AS month_num, c.first_name, c.last_name, p.product_type, p.title,
       p.category_genre, p.artist_actor, l.country, l.city, f.quantity, f.amount
FROM facts f JOIN cus c USING (customer_key) JOIN prod p USING (product_key) JOIN loc l USING (location_key)
"""

COUNTRY_COVERAGE_SQL = STAR + """,
dwc AS (SELECT DISTINCT country FROM loc),
s AS (SELECT DISTINCT 'film_source' AS scope, country FROM film_customers WHERE country IS NOT NULL
      UNION ALL SELECT DISTINCT 'music_source', billing_country FROM music_invoice_lines WHERE billing_country IS NOT NULL
      UNION ALL SELECT 'dw_location', country FROM dwc)
SELECT scope, country, country IN (SELECT country FROM dwc WHERE country IS NOT NULL) AS in_dw FROM s
"""

DUPLICATE_SOURCE_KEYS_SQL = STAR + """
SELECT 'dim_product' AS dimension, source_product_id AS source_id, source_system, COUNT(*) AS occurrences
FROM prod GROUP BY 2, 3 HAVING COUNT(*) > 1
UNION ALL SELECT 'dim_customer', source_customer_id, source_system, COUNT(*) FROM cus GROUP BY 2, 3 HAVING COUNT(*) > 1
UNION ALL SELECT 'dim_location', source_id, source_system, COUNT(*) FROM loc GROUP BY 2, 3 HAVING COUNT(*) > 1
"""

SALES_YEAR_RANGE_SQL = STAR + """
SELECT CAST(MIN(year(transaction_date)) AS INTEGER) AS first_year, CAST(MAX(year(transaction_date)) AS INTEGER)
       AS last_year, CAST(MAX(year(transaction_date)) - 1 AS INTEGER) AS previous_year FROM facts
"""

LATEST_YEAR_REVENUE_SQL = STAR + """
SELECT CAST(yr.last_year AS INTEGER) AS year, CAST(SUM(f.amount) AS DECIMAL(20,2)) AS revenue
FROM facts f, yr WHERE year(f.transaction_date) = yr.last_year GROUP BY yr.last_year
"""

_PREV = STAR + """,
pc AS (SELECT country, CAST(SUM(amount) AS DECIMAL(20,2)) AS revenue FROM fwc, yr
       WHERE fwc.year = yr.last_year - 1 GROUP BY country)
SELECT pc.country, CAST(yr.last_year - 1 AS INTEGER) AS year, pc.revenue FROM pc, yr
ORDER BY revenue DESC, country
"""

TOP_COUNTRY_SQL = _PREV + " LIMIT 1"
SECOND_COUNTRY_SQL = _PREV + " LIMIT 1 OFFSET 1"

_TOP5 = STAR + """,
per AS (SELECT country, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_revenue,
               CAST(SUM(CASE WHEN fwc.year = yr.last_year - 1 THEN amount ELSE 0 END) AS DECIMAL(20,2))
                 AS previous_year_revenue,
               CAST(SUM(CASE WHEN fwc.year = yr.last_year THEN amount ELSE 0 END) AS DECIMAL(20,2))
                 AS last_year_revenue
        FROM fwc, yr GROUP BY country),
top5 AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC, country) AS INTEGER) AS position, *
         FROM per ORDER BY total_revenue DESC, country LIMIT 5)
"""

COUNTRY_REVENUE_BY_YEAR_SQL = _TOP5 + """
SELECT position, country, total_revenue, previous_year_revenue, last_year_revenue FROM top5
"""

COUNTRY_REVENUE_BY_QUARTER_SQL = _TOP5 + """
SELECT f.country,
  CAST(SUM(CASE WHEN quarter(transaction_date) = 1 THEN amount ELSE 0 END) AS DECIMAL(20,2)) AS q1,
  CAST(SUM(CASE WHEN quarter(transaction_date) = 2 THEN amount ELSE 0 END) AS DECIMAL(20,2)) AS q2,
  CAST(SUM(CASE WHEN quarter(transaction_date) = 3 THEN amount ELSE 0 END) AS DECIMAL(20,2)) AS q3,
  CAST(SUM(CASE WHEN quarter(transaction_date) = 4 THEN amount ELSE 0 END) AS DECIMAL(20,2)) AS q4,
  """ + _half_up("SUM(amount) * 100", "COUNT(*)", 2, 20) + """ AS avg_per_transaction
FROM fwc f JOIN top5 t ON t.country = f.country GROUP BY f.country
"""

COUNTRY_SALES_DOLLARS_SQL = STAR + """,
per AS (SELECT country, CAST(SUM(amount) AS DECIMAL(20,2)) AS revenue FROM fwc GROUP BY country)
SELECT country, revenue,
       CASE WHEN revenue < 0 THEN '-$' || format('{:,.2f}', -revenue) ELSE '$' || format('{:,.2f}', revenue) END
         AS revenue_text
FROM per
"""

REFERENCE_SQL = {
    "dim_location": DIM_LOCATION_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_time": DIM_TIME_SQL,
    "sales_extract": SALES_EXTRACT_SQL,
    "sales_facts": SALES_FACTS_SQL,
    "sales_rejects": SALES_REJECTS_SQL,
    "time_agg_facts": TIME_AGG_FACTS_SQL,
    "sales_wide": SALES_WIDE_SQL,
    "country_coverage": COUNTRY_COVERAGE_SQL,
    "duplicate_source_keys": DUPLICATE_SOURCE_KEYS_SQL,
    "sales_year_range": SALES_YEAR_RANGE_SQL,
    "latest_year_revenue": LATEST_YEAR_REVENUE_SQL,
    "top_country": TOP_COUNTRY_SQL,
    "second_country": SECOND_COUNTRY_SQL,
    "country_revenue_by_year": COUNTRY_REVENUE_BY_YEAR_SQL,
    "country_revenue_by_quarter": COUNTRY_REVENUE_BY_QUARTER_SQL,
    "country_sales_dollars": COUNTRY_SALES_DOLLARS_SQL,
}
