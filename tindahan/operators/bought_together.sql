WITH held AS (
    SELECT DISTINCT o.order_id, i.item.id AS product_id
    FROM shop_orders o, unnest(o.items) AS i(item)
    WHERE NOT coalesce(i.item.refunded, false) AND i.item.id IN (SELECT id FROM products)
), shared AS (
    SELECT a.product_id, b.product_id AS partner_id, count(*) AS shared_orders
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY shared_orders DESC, partner_id) AS rank, partner_id, shared_orders
FROM shared
QUALIFY rank <= 5
