WITH u AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units FROM shop_order_lines GROUP BY product_id)
SELECT u.product_id, p.product_name, u.units FROM u LEFT JOIN shop_products p ON u.product_id = p.product_id
WHERE u.units = (SELECT MAX(units) FROM u)
