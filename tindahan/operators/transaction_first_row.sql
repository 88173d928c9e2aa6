-- First displayed row of each order in the newest-first log, with order status.
WITH l AS (SELECT DISTINCT sale_id, transaction_id, sold_at FROM sales_log),
st AS (
    SELECT order_id,
           coalesce(len(items), 0) > 0
           AND coalesce(list_bool_and(list_transform(items, lambda x: coalesce(x.refunded, false))), false) AS c
    FROM shop_orders
)
SELECT l.sale_id, l.transaction_id, l.sold_at,
       row_number() OVER (PARTITION BY l.transaction_id ORDER BY l.sold_at DESC, l.sale_id) = 1 AS is_first,
       coalesce(st.c, false) AS fully_cancelled
FROM l LEFT JOIN st ON l.transaction_id = st.order_id
