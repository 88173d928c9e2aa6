-- Live units per product over all orders, every element counting.
SELECT x.id AS product_id, CAST(sum(coalesce(x.quantity, 0)) AS BIGINT) AS units
FROM shop_orders o, unnest(o.items) AS t(x)
WHERE NOT coalesce(x.refunded, false) AND x.id IS NOT NULL
GROUP BY x.id
