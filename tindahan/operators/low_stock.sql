-- Catalog products with two or fewer units available.
WITH units AS (
    SELECT x.id AS product_id, sum(coalesce(x.quantity, 0)) AS units
    FROM shop_orders o, unnest(o.items) AS t(x)
    WHERE NOT coalesce(x.refunded, false)
    GROUP BY x.id
), s AS (
    SELECT p.id, CAST(greatest(0, p.stock - coalesce(u.units, 0)) AS INTEGER) AS available_stock
    FROM products p LEFT JOIN units u ON p.id = u.product_id
)
SELECT id, available_stock, available_stock <= 2 AS is_low FROM s
