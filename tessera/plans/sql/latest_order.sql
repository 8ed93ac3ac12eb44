SELECT order_id FROM shop_orders ORDER BY order_date DESC NULLS LAST, order_id LIMIT 1
