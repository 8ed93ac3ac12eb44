WITH lr AS (SELECT l.order_id, l.product_id, o.customer_id, o.customer_country, o.employee_id, CAST(l.quantity * p.price AS DECIMAL(38,2)) AS revenue FROM shop_order_lines l JOIN shop_orders o ON l.order_id = o.order_id JOIN shop_products p ON l.product_id = p.product_id)
SELECT CAST(e.employee_id AS INTEGER) AS employee_id, n.employee_first_name, n.employee_last_name, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue, COUNT(DISTINCT order_id) AS orders
FROM lr e JOIN (SELECT employee_id, arg_min_null(employee_first_name, order_id) AS employee_first_name, arg_min_null(employee_last_name, order_id) AS employee_last_name FROM shop_orders GROUP BY employee_id) n ON e.employee_id = n.employee_id
GROUP BY e.employee_id, n.employee_first_name, n.employee_last_name
