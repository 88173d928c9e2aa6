-- Live units per product counting the first live element per order and product.
WITH e AS (
    SELECT o.order_id, g.i AS pos, o.items[g.i] AS x
    FROM (SELECT * FROM shop_orders WHERE len(items) > 0) o, generate_series(1, len(o.items)) AS g(i)
), live AS (
    SELECT order_id, pos, x.id AS product_id, coalesce(x.quantity, 0) AS q
    FROM e WHERE NOT coalesce(x.refunded, false) AND x.id IS NOT NULL
), firsts AS (
    SELECT product_id, arg_min(q, pos) AS q FROM live GROUP BY order_id, product_id
)
SELECT product_id, CAST(sum(q) AS BIGINT) AS units FROM firsts GROUP BY product_id
