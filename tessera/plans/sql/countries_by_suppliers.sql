WITH s AS (SELECT supplier_id, arg_min_null(supplier_name, product_id) AS supplier_name, arg_min_null(contact_name, product_id) AS contact_name, arg_min_null(supplier_phone, product_id) AS supplier_phone, arg_min_null(supplier_country, product_id) AS supplier_country FROM shop_products WHERE supplier_id IS NOT NULL GROUP BY supplier_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, supplier_country) AS INTEGER) AS position, supplier_country, COUNT(*) AS suppliers
FROM s WHERE supplier_country IS NOT NULL GROUP BY supplier_country
