SELECT COUNT(DISTINCT customer_country) AS countries FROM shop_orders
