SELECT COUNT(DISTINCT product_id) AS products FROM shop_products
WHERE lower(substr(product_name, 1, 2)) = 'ta'
