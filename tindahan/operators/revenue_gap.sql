WITH units AS (
    SELECT i.item.id AS id, sum(coalesce(i.item.quantity, 0)) AS sold
    FROM shop_orders o, unnest(o.items) AS i(item)
    WHERE NOT coalesce(i.item.refunded, false)
    GROUP BY 1
), paid AS (
    SELECT product_id, sum(total_revenue) AS paid
    FROM (SELECT DISTINCT sale_id, product_id, total_revenue FROM sales_log WHERE NOT refunded)
    GROUP BY 1
)
SELECT coalesce(p.id, paid.product_id) AS product_id, p.id IS NOT NULL AS in_catalog,
       coalesce(paid, 0) AS revenue_paid, coalesce(sold * price, 0) AS revenue_dashboard,
       coalesce(paid, 0) - coalesce(sold * price, 0) AS gap
FROM products p LEFT JOIN units USING (id) FULL JOIN paid ON p.id = paid.product_id
