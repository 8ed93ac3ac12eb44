"""Reference SQL (DuckDB dialect) for the visit queries.

``CLEAN_VISITS_SQL`` types the raw log exactly as ``visits.clean_visits``
does; the other statements build on it as a CTE named ``c``.
"""

from __future__ import annotations

_TEXT = ["restaurant", "server_emp_id", "server_name", "start_date_hired", "end_date_hired",
         "hourly_rate", "server_birth_date", "server_tin", "visit_date", "visit_time", "meal_type",
         "party_size", "genders", "wait_time", "customer_name", "customer_phone", "customer_email",
         "loyalty_member", "food_bill", "tip_amount", "discount_applied", "payment_method",
         "ordered_alcohol", "alcohol_bill"]


def _nulled(c: str) -> str:
    return (f"CASE WHEN trim({c}) = '' OR trim({c}) IN ('0000-00-00', '9999-99-99', 'N/A') "
            f"THEN NULL ELSE {c} END AS {c}")


def _date(c: str) -> str:
    t = f"trim({c})"
    yy = f"CAST(split_part({t}, '/', 3) AS INTEGER)"
    return (f"CASE WHEN regexp_matches({t}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{2}}$') THEN "
            f"TRY_CAST(printf('%04d-%02d-%02d', CASE WHEN {yy} <= 68 THEN {yy} + 2000 ELSE {yy} + 1900 END, "
            f"CAST(split_part({t}, '/', 1) AS INTEGER), CAST(split_part({t}, '/', 2) AS INTEGER)) AS DATE) "
            f"WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN TRY_CAST({t} AS DATE) END")


def _money(c: str) -> str:
    return f"TRY_CAST(trim({c}) AS DECIMAL(19,4)) AS {c}"


_HM = "trim(visit_time)"
_H = f"CAST(split_part({_HM}, ':', 1) AS INTEGER)"
_M = f"CAST(split_part({_HM}, ':', 2) AS INTEGER)"

CLEAN_VISITS_SQL = f"""
WITH r AS (SELECT * FROM visit_log QUALIFY row_number() OVER (PARTITION BY visit_id) = 1),
n AS (SELECT visit_id, {', '.join(_nulled(c) for c in _TEXT)} FROM r)
SELECT CAST(visit_id AS BIGINT) AS visit_id, restaurant, server_emp_id, server_name,
  {_date('start_date_hired')} AS start_date_hired,
  {_date('end_date_hired')} AS end_date_hired,
  {_money('hourly_rate')},
  CASE WHEN {_date('server_birth_date')} > DATE '2025-01-01'
       THEN CAST({_date('server_birth_date')} - INTERVAL 100 YEAR AS DATE)
       ELSE {_date('server_birth_date')} END AS server_birth_date,
  server_tin,
  {_date('visit_date')} AS visit_date,
  CASE WHEN regexp_matches({_HM}, '^\\d{{1,2}}:\\d{{2}}$') AND {_H} < 24 AND {_M} < 60
       THEN printf('%02d:%02d:00', {_H}, {_M}) END AS visit_time,
  meal_type,
  NULLIF(TRY_CAST(trim(party_size) AS INTEGER), 99) AS party_size,
  genders,
  CASE WHEN TRY_CAST(trim(wait_time) AS INTEGER) < 0 THEN 0 ELSE TRY_CAST(trim(wait_time) AS INTEGER) END
    AS wait_time,
  customer_name, customer_phone, customer_email,
  CASE WHEN loyalty_member IS NULL THEN NULL ELSE lower(trim(loyalty_member)) = 'true' END AS loyalty_member,
  {_money('food_bill')}, {_money('tip_amount')}, {_money('discount_applied')},
  payment_method,
  CASE WHEN ordered_alcohol IS NULL THEN NULL ELSE lower(trim(ordered_alcohol)) = 'yes' END AS ordered_alcohol,
  {_money('alcohol_bill')}
FROM n
"""

_WITH = f"WITH c AS ({CLEAN_VISITS_SQL}),\n"
_STORED = ("s AS (SELECT * FROM c WHERE visit_date IS NOT NULL AND restaurant IS NOT NULL "
           "AND meal_type IS NOT NULL AND payment_method IS NOT NULL)")

VISIT_LOOKUPS_SQL = _WITH + """
l AS (SELECT 'restaurant' AS lookup, restaurant AS value, MIN(visit_id) AS f FROM c WHERE restaurant IS NOT NULL GROUP BY 2
      UNION ALL SELECT 'meal_type', meal_type, MIN(visit_id) FROM c WHERE meal_type IS NOT NULL GROUP BY 2
      UNION ALL SELECT 'payment_method', payment_method, MIN(visit_id) FROM c WHERE payment_method IS NOT NULL GROUP BY 2)
SELECT lookup, CAST(ROW_NUMBER() OVER (PARTITION BY lookup ORDER BY f) AS BIGINT) AS id, value FROM l
"""

VISIT_CUSTOMERS_SQL = _WITH + """
t AS (SELECT customer_name, customer_phone, customer_email, loyalty_member, MIN(visit_id) AS f
      FROM c WHERE customer_name IS NOT NULL GROUP BY ALL)
SELECT CAST(1 AS BIGINT) AS customer_id, 'Unknown' AS customer_name, CAST(NULL AS VARCHAR) AS customer_phone,
       CAST(NULL AS VARCHAR) AS customer_email, false AS loyalty_member
UNION ALL
SELECT CAST(1 + ROW_NUMBER() OVER (ORDER BY f) AS BIGINT), customer_name, customer_phone, customer_email, loyalty_member
FROM t
"""

VISIT_SERVERS_SQL = _WITH + """
t AS (SELECT server_emp_id, server_name, server_birth_date, server_tin, start_date_hired, end_date_hired,
             hourly_rate, MIN(visit_id) AS f FROM c WHERE server_emp_id IS NOT NULL GROUP BY ALL)
SELECT CAST(1 AS BIGINT) AS server_id, '0' AS server_emp_id, 'Unknown' AS server_name,
       CAST(NULL AS DATE) AS server_birth_date, CAST(NULL AS VARCHAR) AS server_tin,
       CAST(NULL AS DATE) AS start_date_hired, CAST(NULL AS DATE) AS end_date_hired,
       CAST(NULL AS DECIMAL(19,4)) AS hourly_rate
UNION ALL
SELECT CAST(1 + ROW_NUMBER() OVER (ORDER BY f) AS BIGINT), server_emp_id, server_name, server_birth_date,
       server_tin, start_date_hired, end_date_hired, hourly_rate FROM t
"""

# Customer and server ids: the lowest id per name / employee id, which is the
# tuple with the earliest first visit.
_IDS = """
ct AS (SELECT customer_name, customer_phone, customer_email, loyalty_member, MIN(visit_id) AS f
       FROM c WHERE customer_name IS NOT NULL GROUP BY ALL),
cid AS (SELECT customer_name, 1 + ROW_NUMBER() OVER (ORDER BY f) AS customer_id, loyalty_member FROM ct),
cmin AS (SELECT customer_name, MIN(customer_id) AS customer_id, arg_min_null(loyalty_member, customer_id) AS loyal
         FROM cid GROUP BY customer_name),
st AS (SELECT server_emp_id, server_name, server_birth_date, server_tin, start_date_hired, end_date_hired,
              hourly_rate, MIN(visit_id) AS f FROM c WHERE server_emp_id IS NOT NULL GROUP BY ALL),
sid AS (SELECT server_emp_id, 1 + ROW_NUMBER() OVER (ORDER BY f) AS server_id FROM st),
smin AS (SELECT server_emp_id, MIN(server_id) AS server_id FROM sid GROUP BY server_emp_id),
lk AS (SELECT 'restaurant' AS lookup, restaurant AS value, MIN(visit_id) AS f FROM c WHERE restaurant IS NOT NULL GROUP BY 2
       UNION ALL SELECT 'meal_type', meal_type, MIN(visit_id) FROM c WHERE meal_type IS NOT NULL GROUP BY 2
       UNION ALL SELECT 'payment_method', payment_method, MIN(visit_id) FROM c WHERE payment_method IS NOT NULL GROUP BY 2),
lid AS (SELECT lookup, value, ROW_NUMBER() OVER (PARTITION BY lookup ORDER BY f) AS id FROM lk),
"""

VISIT_FACTS_SQL = _WITH + _IDS + _STORED + """
SELECT s.visit_id, CAST(COALESCE(cmin.customer_id, 1) AS BIGINT) AS customer_id, CAST(r.id AS BIGINT) AS restaurant_id,
       s.visit_date, s.visit_time, CAST(m.id AS BIGINT) AS meal_type_id, COALESCE(s.party_size, 1) AS party_size,
       s.genders, COALESCE(s.wait_time, 0) AS wait_time, CAST(COALESCE(smin.server_id, 1) AS BIGINT) AS server_id
FROM s
JOIN lid r ON r.lookup = 'restaurant' AND r.value = s.restaurant
JOIN lid m ON m.lookup = 'meal_type' AND m.value = s.meal_type
LEFT JOIN cmin ON cmin.customer_name = s.customer_name
LEFT JOIN smin ON smin.server_emp_id = s.server_emp_id
"""

VISIT_BILLING_SQL = _WITH + _IDS + _STORED + """
SELECT s.visit_id AS billing_id, s.visit_id, COALESCE(food_bill, 0) AS food_bill,
       COALESCE(tip_amount, 0) AS tip_amount, COALESCE(discount_applied, 0) AS discount_applied,
       COALESCE(ordered_alcohol, false) AS ordered_alcohol, CAST(p.id AS BIGINT) AS payment_method_id
FROM s JOIN lid p ON p.lookup = 'payment_method' AND p.value = s.payment_method
"""

VISIT_ALCOHOL_BILLING_SQL = _WITH + _STORED + """
SELECT visit_id AS billing_id, COALESCE(alcohol_bill, 0) AS alcohol_bill FROM s
"""

REVENUE_BY_YEAR_SQL = _WITH + _STORED + """,
y AS (SELECT CAST(year(visit_date) AS INTEGER) AS year,
             SUM(COALESCE(food_bill, 0) + COALESCE(alcohol_bill, 0)) AS rev, COUNT(*) AS n,
             SUM(COALESCE(party_size, 1)) AS party FROM s GROUP BY 1)
SELECT year, CAST(ROUND(rev, 2) AS DECIMAL(38,2)) AS revenue,
       CAST(CAST((CAST(rev * 10000 AS HUGEINT) * 2 + n * 100) // (2 * n * 100) AS DECIMAL(38,0))
            * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS revenue_per_bill,
       CAST(CAST((CAST(party AS HUGEINT) * 200 + n) // (2 * n) AS DECIMAL(18,0))
            * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(10,2)) AS avg_party_size
FROM y
"""

REVENUE_TREND_SQL = _WITH + _STORED + """
SELECT CAST(year(visit_date) AS INTEGER) AS year,
       CAST(ROUND(SUM(COALESCE(food_bill, 0) + COALESCE(alcohol_bill, 0)), 2) AS DECIMAL(38,2)) AS revenue
FROM s GROUP BY 1
"""

REVENUE_BY_RESTAURANT_SQL = _WITH + _IDS + _STORED + """
SELECT s.restaurant, COUNT(*) AS visits, COUNT(DISTINCT cmin.customer_id) AS customers,
       COUNT(DISTINCT cmin.customer_id) AS loyalty_customers,
       CAST(ROUND(SUM(COALESCE(food_bill, 0) + COALESCE(alcohol_bill, 0)), 2) AS DECIMAL(38,2)) AS revenue
FROM s JOIN cmin ON cmin.customer_name = s.customer_name
WHERE cmin.loyal
GROUP BY s.restaurant
"""

CHECK_ROWS_SQL = _WITH + """
w AS (SELECT visit_id, wait_time AS raw_wait FROM visit_log QUALIFY row_number() OVER (PARTITION BY visit_id) = 1),
x AS (SELECT c.*, w.raw_wait FROM c LEFT JOIN w USING (visit_id))
SELECT visit_id, 'visit_date_null' AS rule, CAST(NULL AS VARCHAR) AS value FROM x WHERE visit_date IS NULL
UNION ALL SELECT visit_id, 'restaurant_null', NULL FROM x WHERE restaurant IS NULL
UNION ALL SELECT visit_id, 'meal_type_null', NULL FROM x WHERE meal_type IS NULL
UNION ALL SELECT visit_id, 'payment_method_null', NULL FROM x WHERE payment_method IS NULL
UNION ALL SELECT visit_id, 'wait_negative', raw_wait FROM x WHERE TRY_CAST(trim(raw_wait) AS INTEGER) < 0
UNION ALL SELECT visit_id, 'party_size_unknown', NULL FROM x WHERE party_size IS NULL
UNION ALL SELECT visit_id, 'customer_name_length', customer_name FROM x WHERE length(customer_name) > 255
UNION ALL SELECT visit_id, 'customer_phone_length', customer_phone FROM x WHERE length(customer_phone) > 20
UNION ALL SELECT visit_id, 'server_tin_length', server_tin FROM x WHERE length(server_tin) > 20
UNION ALL SELECT visit_id, 'genders_length', genders FROM x WHERE length(genders) > 99
UNION ALL SELECT visit_id, 'genders_mismatch', genders FROM x
  WHERE party_size IS NOT NULL AND genders IS NOT NULL AND length(genders) <> party_size
"""

REFERENCE_SQL = {
    "clean_visits": CLEAN_VISITS_SQL,
    "visit_lookups": VISIT_LOOKUPS_SQL,
    "visit_customers": VISIT_CUSTOMERS_SQL,
    "visit_servers": VISIT_SERVERS_SQL,
    "visit_facts": VISIT_FACTS_SQL,
    "visit_billing": VISIT_BILLING_SQL,
    "visit_alcohol_billing": VISIT_ALCOHOL_BILLING_SQL,
    "revenue_by_year": REVENUE_BY_YEAR_SQL,
    "revenue_trend": REVENUE_TREND_SQL,
    "revenue_by_restaurant": REVENUE_BY_RESTAURANT_SQL,
    "check_rows": CHECK_ROWS_SQL,
}
