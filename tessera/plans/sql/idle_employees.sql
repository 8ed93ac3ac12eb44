SELECT COUNT(*) AS idle_employees FROM range(1, 11) r(employee_id)
WHERE employee_id NOT IN (SELECT employee_id FROM shop_orders WHERE employee_id IS NOT NULL)
