WITH lr AS (SELECT l.order_id, l.product_id, o.customer_id, o.customer_country, o.employee_id, CAST(l.quantity * p.price AS DECIMAL(38,2)) AS revenue FROM shop_order_lines l JOIN shop_orders o ON l.order_id = o.order_id JOIN shop_products p ON l.product_id = p.product_id), cs AS (SELECT customer_country, SUM(revenue) AS spend FROM lr WHERE customer_country IS NOT NULL GROUP BY customer_country)
SELECT CAST(MAX(spend) - MIN(spend) AS DECIMAL(38,2)) AS spend_gap FROM cs
