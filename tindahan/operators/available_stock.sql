-- Initial stock less all-time live units, floored at zero, for every catalog product.
WITH units AS (
    SELECT x.id AS product_id, sum(coalesce(x.quantity, 0)) AS units
    FROM shop_orders o, unnest(o.items) AS t(x)
    WHERE NOT coalesce(x.refunded, false)
    GROUP BY x.id
)
SELECT p.id, p.title, p.category, p.price, p.stock, p.date_added,
       CAST(greatest(0, p.stock - coalesce(u.units, 0)) AS INTEGER) AS available_stock
FROM products p LEFT JOIN units u ON p.id = u.product_id
