"""Reference SQL (DuckDB dialect) for the raw-table checks, surrogate keys,
film catalog, document intake and change-feed queries."""

from __future__ import annotations

CHECK_UNIQUE_SQL = r"""
SELECT 'visit_log' AS table_name, COALESCE(CAST(visit_id AS VARCHAR), '\N') AS key_value, COUNT(*) AS occurrences
FROM visit_log GROUP BY visit_id HAVING COUNT(*) > 1
UNION ALL SELECT 'film_catalog', COALESCE(CAST(film_id AS VARCHAR), '\N') || '|' || COALESCE(category, '\N'), COUNT(*)
FROM film_catalog GROUP BY film_id, category HAVING COUNT(*) > 1
UNION ALL SELECT 'film_payments', COALESCE(CAST(payment_id AS VARCHAR), '\N'), COUNT(*)
FROM film_payments GROUP BY payment_id HAVING COUNT(*) > 1
UNION ALL SELECT 'music_invoice_lines', COALESCE(CAST(invoice_line_id AS VARCHAR), '\N'), COUNT(*)
FROM music_invoice_lines GROUP BY invoice_line_id HAVING COUNT(*) > 1
UNION ALL SELECT 'shop_order_lines', COALESCE(CAST(order_detail_id AS VARCHAR), '\N'), COUNT(*)
FROM shop_order_lines GROUP BY order_detail_id HAVING COUNT(*) > 1
UNION ALL SELECT 'line_changes', COALESCE(CAST(change_id AS VARCHAR), '\N'), COUNT(*)
FROM line_changes GROUP BY change_id HAVING COUNT(*) > 1
UNION ALL SELECT 'intake_files', COALESCE(path, '\N'), COUNT(*) FROM intake_files GROUP BY path HAVING COUNT(*) > 1
"""


def _orphans(child: str, col: str, parent: str, pcol: str) -> str:
    return (f"SELECT '{child}.{col}' AS relation, CAST({col} AS BIGINT) AS value, COUNT(*) AS child_rows "
            f"FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN "
            f"(SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL) GROUP BY {col}")


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL ".join([
    _orphans("film_payments", "customer_id", "film_customers", "customer_id"),
    _orphans("film_payments", "film_id", "film_catalog", "film_id"),
    _orphans("music_invoice_lines", "customer_id", "music_customers", "customer_id"),
    _orphans("music_invoice_lines", "track_id", "music_tracks", "track_id"),
    _orphans("shop_order_lines", "order_id", "shop_orders", "order_id"),
    _orphans("shop_order_lines", "product_id", "shop_products", "product_id"),
    _orphans("line_changes", "order_id", "shop_orders", "order_id"),
    _orphans("line_changes", "product_id", "shop_products", "product_id"),
])

SURROGATE_KEYS_SQL = """
SELECT payment_id, CAST(ROW_NUMBER() OVER (ORDER BY payment_date NULLS LAST, payment_id) AS BIGINT) AS row_id
FROM (SELECT DISTINCT payment_id, payment_date FROM film_payments)
"""

FILMS_PER_RATING_SQL = """
SELECT rating, COUNT(DISTINCT film_id) AS films FROM film_catalog GROUP BY rating
"""

FILM_BY_TITLE_SQL = """
SELECT DISTINCT film_id, title, length, rental_rate, release_year FROM film_catalog
WHERE title = (SELECT arg_min_null(title, film_id) FROM film_catalog)
"""

# Name checks of the intake folder: status, then fields of valid names.
_DOC_FIELDS = r"""
WITH p AS (SELECT *, string_split(file_name, '.') AS parts FROM intake_files),
d AS (SELECT *,
        CASE WHEN regexp_matches(parts[2], '^\d{6}$') THEN TRY_CAST(
          CAST(CASE WHEN CAST(substr(parts[2], 5, 2) AS INTEGER) <= 68 THEN 2000 ELSE 1900 END
               + CAST(substr(parts[2], 5, 2) AS INTEGER) AS VARCHAR)
          || '-' || substr(parts[2], 3, 2) || '-' || substr(parts[2], 1, 2) AS DATE) END AS first_d,
        CASE WHEN regexp_matches(parts[3], '^\d{6}$') THEN TRY_CAST(
          CAST(CASE WHEN CAST(substr(parts[3], 5, 2) AS INTEGER) <= 68 THEN 2000 ELSE 1900 END
               + CAST(substr(parts[3], 5, 2) AS INTEGER) AS VARCHAR)
          || '-' || substr(parts[3], 3, 2) || '-' || substr(parts[3], 1, 2) AS DATE) END AS last_d
      FROM p),
v AS (SELECT *,
        CASE WHEN size = 0 THEN 'empty'
             WHEN starts_with(file_name, '_') OR starts_with(file_name, '.') THEN 'hidden'
             WHEN len(parts) <> 4 OR len(list_filter(parts, lambda x: x = '')) > 0 THEN 'wrong_parts'
             WHEN parts[4] NOT IN ('xml', 'csv', 'json') THEN 'bad_extension'
             WHEN first_d IS NULL OR last_d IS NULL THEN 'bad_date'
             WHEN first_d > last_d THEN 'first_after_last'
             ELSE 'valid' END AS status
      FROM d),
f AS (SELECT *,
        CASE WHEN status = 'valid' THEN parts[1] END AS customer,
        CASE WHEN status = 'valid' THEN parts[2] END AS first_day,
        CASE WHEN status = 'valid' THEN parts[4] END AS ext,
        CASE WHEN status = 'valid' THEN parts[2] || '/' || parts[4] || '/' || parts[1] END AS target
      FROM v)
"""

VALIDATE_DOCUMENTS_SQL = _DOC_FIELDS + "SELECT path, file_name, status FROM f"

DOCUMENT_FIELDS_SQL = _DOC_FIELDS + "SELECT path, customer, first_day, ext, target FROM f"


def _outcomes(order: str) -> str:
    return _DOC_FIELDS + f""",
o AS (SELECT *, CASE WHEN status <> 'valid' THEN status
                     WHEN ROW_NUMBER() OVER (PARTITION BY target ORDER BY {order}) = 1 THEN 'stored'
                     ELSE 'duplicate_target' END AS outcome FROM f)
"""


STORE_DOCUMENTS_SQL = _outcomes("file_name, path") + "SELECT path, outcome, target FROM o"

INTAKE_STREAM_SQL = _outcomes("date_trunc('hour', modified_at), file_name, path") + \
    "SELECT path, outcome, target FROM o"

DOCUMENT_AUDIT_SQL = _outcomes("file_name, path") + """
SELECT path, target, CAST(size AS BIGINT) AS source_size, CAST(octet_length(content) AS BIGINT) AS stored_size,
       size = octet_length(content) AS ok
FROM o WHERE outcome = 'stored'
"""

_LINE_TOTALS = """
SELECT CAST(r.employee_id AS INTEGER) AS employee_id, CAST(COALESCE(t.total, 0) AS DECIMAL(38,2)) AS total_sold
FROM range(1, 11) r(employee_id)
LEFT JOIN (SELECT o.employee_id, SUM(l.quantity * p.price) AS total
           FROM lines l JOIN shop_orders o ON o.order_id = l.order_id JOIN shop_products p ON p.product_id = l.product_id
           GROUP BY o.employee_id) t ON t.employee_id = r.employee_id
"""

BACKFILL_TOTAL_SOLD_SQL = "WITH lines AS (SELECT * FROM shop_order_lines)" + _LINE_TOTALS

# The change feed replayed as sets: a line's fate is decided by its last
# change and, for a trailing update, by whether it existed before.
_APPLIED = """
WITH ch AS (SELECT *, lower(trim(op)) AS o FROM line_changes
            QUALIFY row_number() OVER (PARTITION BY change_id) = 1),
k AS (SELECT order_detail_id,
             arg_max_null(o, change_id) AS last_op,
             arg_max_null(order_id, change_id) AS order_id,
             arg_max_null(product_id, change_id) AS product_id,
             arg_max_null(quantity, change_id) AS quantity,
             arg_max_null(o, change_id) FILTER (WHERE o IN ('insert', 'delete')) AS last_structural
      FROM ch WHERE o IN ('insert', 'update', 'delete') GROUP BY order_detail_id),
lines AS (
  SELECT order_detail_id, order_id, product_id, quantity FROM shop_order_lines
  WHERE order_detail_id NOT IN (SELECT order_detail_id FROM k)
  UNION ALL
  SELECT k.order_detail_id, k.order_id, k.product_id, k.quantity FROM k
  WHERE k.last_op = 'insert'
     OR (k.last_op = 'update' AND (k.last_structural = 'insert'
         OR (k.last_structural IS NULL AND k.order_detail_id IN (SELECT order_detail_id FROM shop_order_lines)))))
"""

APPLY_CHANGES_SQL = _APPLIED + "SELECT * FROM lines"
MAINTAIN_TOTAL_SOLD_SQL = _APPLIED + _LINE_TOTALS

REFERENCE_SQL = {
    "check_unique": CHECK_UNIQUE_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "surrogate_keys": SURROGATE_KEYS_SQL,
    "films_per_rating": FILMS_PER_RATING_SQL,
    "film_by_title": FILM_BY_TITLE_SQL,
    "clustered_lookup": FILM_BY_TITLE_SQL,
    "validate_documents": VALIDATE_DOCUMENTS_SQL,
    "document_fields": DOCUMENT_FIELDS_SQL,
    "store_documents": STORE_DOCUMENTS_SQL,
    "intake_stream": INTAKE_STREAM_SQL,
    "document_audit": DOCUMENT_AUDIT_SQL,
}
