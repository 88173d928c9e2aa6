-- Key values held by two or more rows, per table and key.
SELECT 'products' AS table_name, 'id' AS key_column, CAST(id AS VARCHAR) AS key_value, count(*) AS row_count
FROM products WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'shop_orders', 'order_id', order_id, count(*) FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'sales_log', 'sale_id', sale_id, count(*) FROM sales_log WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) > 1
UNION ALL
SELECT 'admins', 'id', id, count(*) FROM admins WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'buyers', 'id', id, count(*) FROM buyers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'buyers', 'lower(username)', lower(username), count(*) FROM buyers WHERE username IS NOT NULL
GROUP BY lower(username) HAVING count(*) > 1
