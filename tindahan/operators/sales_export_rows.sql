-- Exported sales sheet rows, repeated rows once, newest first.
SELECT sale_id, transaction_id AS order_id, sold_at, product_name AS product_purchased, category,
       quantity AS qty_sold, price AS unit_price, total_revenue AS total_paid,
       CASE WHEN refunded THEN 'Refunded' ELSE 'Active' END AS status
FROM (SELECT DISTINCT * FROM sales_log)
ORDER BY sold_at DESC, sale_id
