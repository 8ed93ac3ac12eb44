WITH r AS (SELECT l.product_id, COUNT(DISTINCT o.customer_id) AS customers
           FROM shop_order_lines l JOIN shop_orders o ON l.order_id = o.order_id GROUP BY l.product_id)
SELECT r.product_id, p.product_name, r.customers FROM r JOIN shop_products p ON r.product_id = p.product_id
WHERE r.customers = (SELECT MAX(customers) FROM r)
