-- One row per order item with its 0-based position.
SELECT o.order_id, o.order_date, CAST(g.i - 1 AS INTEGER) AS pos,
       o.items[g.i].id AS product_id, o.items[g.i].title AS title, o.items[g.i].category AS category,
       o.items[g.i].price AS price, o.items[g.i].quantity AS quantity,
       coalesce(o.items[g.i].refunded, false) AS refunded
FROM (SELECT * FROM shop_orders WHERE len(items) > 0) o, generate_series(1, len(o.items)) AS g(i)
