-- Sales without an order; admin or buyer rows without a user.
SELECT DISTINCT 'sales_log' AS table_name, sale_id AS row_key, 'order_missing' AS rule
FROM sales_log l WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.transaction_id)
UNION
SELECT DISTINCT 'admins', a.id, 'user_missing' FROM admins a WHERE NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.id = a.id)
UNION
SELECT DISTINCT 'buyers', b.id, 'user_missing' FROM buyers b WHERE NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.id = b.id)
