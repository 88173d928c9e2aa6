-- Card state of each viewed catalog product in each cart, all categories.
WITH units AS (
    SELECT x.id AS product_id, sum(coalesce(x.quantity, 0)) AS units
    FROM shop_orders o, unnest(o.items) AS t(x)
    WHERE NOT coalesce(x.refunded, false)
    GROUP BY x.id
), stock AS (
    SELECT p.id, p.category, CAST(greatest(0, p.stock - coalesce(u.units, 0)) AS INTEGER) AS available
    FROM products p LEFT JOIN units u ON p.id = u.product_id
), views AS (
    SELECT DISTINCT cart_id, product_id FROM cart_events
), in_cart AS (
    SELECT cart_id, product_id, CAST(sum(quantity) AS INTEGER) AS q FROM (SELECT DISTINCT * FROM cart_lines) GROUP BY 1, 2
)
SELECT v.cart_id, v.product_id, s.available, coalesce(i.q, 0) AS in_cart,
       CAST(s.available - coalesce(i.q, 0) AS INTEGER) AS max_addable,
       CASE WHEN s.available - coalesce(i.q, 0) > 0 THEN 'Add to Cart' WHEN s.available = 0 THEN 'Sold Out'
            ELSE 'Max Limit' END AS state,
       CASE WHEN s.available > 0 THEN CAST(s.available AS VARCHAR) || ' units available' ELSE 'Out of Stock' END AS stock_label,
       coalesce(nullif(s.category, ''), 'General') AS category_label
FROM views v JOIN stock s ON s.id = v.product_id
LEFT JOIN in_cart i ON i.cart_id = v.cart_id AND i.product_id = v.product_id
