SELECT supplier_name,
       CAST(CAST((CAST(SUM(price * 100) AS HUGEINT) * 2 + COUNT(price)) // (2 * COUNT(price)) AS DECIMAL(18,0))
            * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(14,2)) AS avg_price
FROM shop_products GROUP BY supplier_name
