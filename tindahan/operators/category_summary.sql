-- The five dashboard figures for the category choices all, sewn and crochet, no dates.
WITH units AS (
    SELECT x.id AS product_id, sum(coalesce(x.quantity, 0)) AS units
    FROM shop_orders o, unnest(o.items) AS t(x)
    WHERE NOT coalesce(x.refunded, false) AND x.id IS NOT NULL
    GROUP BY x.id
), bd AS (
    SELECT lower(regexp_replace(coalesce(p.category, ''), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS norm,
           coalesce(u.units, 0) * p.price AS revenue, coalesce(u.units, 0) AS sold,
           greatest(0, p.stock - coalesce(u.units, 0)) AS left_
    FROM products p LEFT JOIN units u ON p.id = u.product_id
), ref AS (
    SELECT lower(regexp_replace(coalesce(category, ''), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS norm,
           total_revenue
    FROM (SELECT DISTINCT * FROM sales_log) WHERE refunded
), choices AS (
    SELECT * FROM (VALUES ('all'), ('sewn'), ('crochet')) AS t(c)
)
SELECT c AS category_filter,
       CAST(coalesce((SELECT sum(revenue) FROM bd WHERE c = 'all' OR norm = c), 0) AS DECIMAL(38, 2)) AS total_revenue,
       CAST(coalesce((SELECT sum(sold) FROM bd WHERE c = 'all' OR norm = c), 0) AS BIGINT) AS total_units,
       CAST(coalesce((SELECT sum(total_revenue) FROM ref WHERE c = 'all' OR norm = c), 0) AS DECIMAL(38, 2)) AS total_refunded,
       CAST(coalesce((SELECT sum(left_) FROM bd WHERE c = 'all' OR norm = c), 0) AS BIGINT) AS total_stock,
       CAST((SELECT count(*) FROM bd WHERE c = 'all' OR norm = c) AS BIGINT) AS product_count
FROM choices
