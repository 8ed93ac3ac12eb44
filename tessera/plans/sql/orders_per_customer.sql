SELECT customer_id, arg_min_null(customer_name, order_id) AS customer_name, COUNT(DISTINCT order_id) AS orders
FROM shop_orders GROUP BY customer_id
