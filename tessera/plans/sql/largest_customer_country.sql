WITH h AS (SELECT customer_id, arg_min_null(customer_country, order_id) AS customer_country FROM shop_orders GROUP BY customer_id)
SELECT customer_country, COUNT(*) AS customers FROM h WHERE customer_country IS NOT NULL
GROUP BY customer_country ORDER BY customers DESC, customer_country LIMIT 1
