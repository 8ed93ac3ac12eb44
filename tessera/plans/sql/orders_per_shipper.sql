SELECT shipper_name, COUNT(DISTINCT order_id) AS orders FROM shop_orders GROUP BY shipper_name
