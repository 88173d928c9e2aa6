-- The five dashboard figures with no filter.
WITH units AS (
    SELECT x.id AS product_id, sum(coalesce(x.quantity, 0)) AS units
    FROM shop_orders o, unnest(o.items) AS t(x)
    WHERE NOT coalesce(x.refunded, false)
    GROUP BY x.id
), bd AS (
    SELECT coalesce(u.units, 0) * p.price AS revenue, coalesce(u.units, 0) AS sold,
           greatest(0, p.stock - coalesce(u.units, 0)) AS left_
    FROM products p LEFT JOIN units u ON p.id = u.product_id
), refunded AS (
    SELECT coalesce(sum(total_revenue), 0) AS r FROM (SELECT DISTINCT * FROM sales_log) WHERE refunded
)
SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(38, 2)) AS total_revenue,
       CAST(coalesce(sum(sold), 0) AS BIGINT) AS total_units,
       CAST((SELECT r FROM refunded) AS DECIMAL(38, 2)) AS total_refunded,
       CAST(coalesce(sum(left_), 0) AS BIGINT) AS total_stock,
       CAST(count(*) AS BIGINT) AS product_count
FROM bd
