-- Rows breaking the NOT NULL, price, stock, category and role rules.
WITH v AS (
    SELECT 'products' AS t, CAST(id AS VARCHAR) AS k, unnest([
        CASE WHEN title IS NULL THEN 'title_not_null' END, CASE WHEN category IS NULL THEN 'category_not_null' END,
        CASE WHEN price IS NULL THEN 'price_not_null' END, CASE WHEN stock IS NULL THEN 'stock_not_null' END,
        CASE WHEN date_added IS NULL THEN 'date_added_not_null' END, CASE WHEN price <= 0 THEN 'price_positive' END,
        CASE WHEN stock < 0 THEN 'stock_non_negative' END,
        CASE WHEN category NOT IN ('Sewn', 'Crochet') THEN 'category_list' END]) AS r FROM products
    UNION ALL
    SELECT 'shop_orders', order_id, unnest([
        CASE WHEN order_date IS NULL THEN 'order_date_not_null' END, CASE WHEN items IS NULL THEN 'items_not_null' END,
        CASE WHEN total IS NULL THEN 'total_not_null' END]) FROM shop_orders
    UNION ALL
    SELECT 'sales_log', sale_id, unnest([
        CASE WHEN transaction_id IS NULL THEN 'transaction_id_not_null' END,
        CASE WHEN product_id IS NULL THEN 'product_id_not_null' END, CASE WHEN quantity IS NULL THEN 'quantity_not_null' END,
        CASE WHEN price IS NULL THEN 'price_not_null' END, CASE WHEN total_revenue IS NULL THEN 'total_revenue_not_null' END,
        CASE WHEN sold_at IS NULL THEN 'sold_at_not_null' END, CASE WHEN refunded IS NULL THEN 'refunded_not_null' END])
    FROM sales_log
    UNION ALL
    SELECT 'admins', id, unnest([
        CASE WHEN role IS NULL THEN 'role_not_null' END, CASE WHEN created_at IS NULL THEN 'created_at_not_null' END,
        CASE WHEN role NOT IN ('admin', 'super_admin') THEN 'role_list' END]) FROM admins
    UNION ALL
    SELECT 'buyers', id, unnest([
        CASE WHEN username IS NULL THEN 'username_not_null' END,
        CASE WHEN created_at IS NULL THEN 'created_at_not_null' END]) FROM buyers
)
SELECT DISTINCT t AS table_name, k AS row_key, r AS rule FROM v WHERE r IS NOT NULL
