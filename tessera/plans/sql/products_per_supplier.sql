SELECT supplier_name, COUNT(DISTINCT product_id) AS products FROM shop_products GROUP BY supplier_name
