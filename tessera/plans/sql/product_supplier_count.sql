SELECT COUNT(DISTINCT supplier_id) AS suppliers FROM shop_products
