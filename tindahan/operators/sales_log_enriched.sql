-- On-screen sales log with catalog fallbacks for blank names and categories.
SELECT l.sale_id, l.transaction_id, l.product_id,
       coalesce(nullif(l.product_name, ''), p.title, 'Deleted Product') AS display_name,
       coalesce(nullif(l.category, ''), p.category, 'N/A') AS display_category,
       p.image, l.quantity, l.price, l.total_revenue, l.sold_at, l.refunded
FROM (SELECT DISTINCT * FROM sales_log) l LEFT JOIN products p ON l.product_id = p.id
