-- Units sold and refunded per product id over every order item, and their ratio.
WITH e AS (
    SELECT x.id AS product_id, CAST(coalesce(x.quantity, 0) AS BIGINT) AS q, coalesce(x.refunded, false) AS r
    FROM shop_orders o, unnest(o.items) AS t(x) WHERE x.id IS NOT NULL
)
SELECT product_id, sum(q) AS units_sold, sum(CASE WHEN r THEN q ELSE 0 END) AS units_refunded,
       CASE WHEN sum(q) <> 0 THEN sum(CASE WHEN r THEN q ELSE 0 END)::DOUBLE / sum(q) END AS refund_rate
FROM e GROUP BY product_id
