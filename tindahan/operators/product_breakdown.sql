-- Product breakdown, unfiltered: units sold, revenue at catalog price, stock left.
WITH live AS (
    SELECT x.id AS product_id, coalesce(x.quantity, 0) AS q
    FROM shop_orders o, unnest(o.items) AS t(x)
    WHERE NOT coalesce(x.refunded, false) AND x.id IS NOT NULL
), units AS (
    SELECT product_id, sum(q) AS units FROM live GROUP BY product_id
)
SELECT p.id, p.title, p.category, p.price,
       CAST(greatest(0, p.stock - coalesce(u.units, 0)) AS INTEGER) AS stock_available,
       CAST(coalesce(u.units, 0) AS BIGINT) AS total_sold,
       p.date_added,
       CAST(coalesce(u.units, 0) * p.price AS DECIMAL(38, 2)) AS total_revenue
FROM products p LEFT JOIN units u ON p.id = u.product_id
