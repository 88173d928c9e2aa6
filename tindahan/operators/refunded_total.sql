-- Amount paid on refunded log lines, repeated rows once, no filter.
SELECT CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(38, 2)) AS total_refunded
FROM (SELECT DISTINCT * FROM sales_log)
WHERE refunded
