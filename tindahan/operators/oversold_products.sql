-- Catalog products whose all-time live units exceed the stored stock.
WITH units AS (
    SELECT x.id AS product_id, sum(coalesce(x.quantity, 0)) AS units
    FROM shop_orders o, unnest(o.items) AS t(x)
    WHERE NOT coalesce(x.refunded, false)
    GROUP BY x.id
)
SELECT p.id, p.title, p.stock, CAST(u.units AS BIGINT) AS units, CAST(u.units - p.stock AS BIGINT) AS oversold_by
FROM products p JOIN units u ON p.id = u.product_id
WHERE u.units > p.stock
