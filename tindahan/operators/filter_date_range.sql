-- Sales from 2025-03-01 to 2025-03-31 inclusive, Manila local days.
SELECT * FROM sales_log
WHERE sold_at >= timezone('Asia/Manila', TIMESTAMP '2025-03-01 00:00:00')
  AND sold_at < timezone('Asia/Manila', TIMESTAMP '2025-04-01 00:00:00')
