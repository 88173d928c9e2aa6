-- The sales log as stored, newest first.
SELECT * FROM sales_log ORDER BY sold_at DESC, sale_id
