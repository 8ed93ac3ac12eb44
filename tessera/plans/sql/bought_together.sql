WITH held AS (SELECT DISTINCT order_id, product_id FROM shop_order_lines),
     each_product AS (SELECT product_id, COUNT(*) AS orders FROM held GROUP BY product_id),
     pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
               FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together::DOUBLE * (SELECT COUNT(DISTINCT order_id) FROM held) / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs JOIN each_product a ON a.product_id = product_a JOIN each_product b ON b.product_id = product_b
