WITH lr AS (SELECT l.order_id, l.product_id, o.customer_id, o.customer_country, o.employee_id, CAST(l.quantity * p.price AS DECIMAL(38,2)) AS revenue FROM shop_order_lines l JOIN shop_orders o ON l.order_id = o.order_id JOIN shop_products p ON l.product_id = p.product_id)
SELECT CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(38,2)) AS spend FROM lr WHERE customer_country IN ('Germany', 'France')
