WITH c AS (SELECT supplier_id, arg_min_null(supplier_name, product_id) AS supplier_name, COUNT(DISTINCT product_id) AS products
           FROM shop_products WHERE supplier_id IS NOT NULL GROUP BY supplier_id)
SELECT supplier_id, supplier_name, products FROM c WHERE products = (SELECT MIN(products) FROM c)
