-- The five dashboard figures for every UTC month of the order history.
WITH live AS (
    SELECT date_trunc('month', o.order_date AT TIME ZONE 'UTC')::DATE AS month, x.id AS product_id,
           coalesce(x.quantity, 0) AS q
    FROM shop_orders o, unnest(o.items) AS t(x)
    WHERE NOT coalesce(x.refunded, false) AND x.id IS NOT NULL
), all_time AS (
    SELECT product_id, sum(q) AS units FROM live GROUP BY product_id
), stock AS (
    SELECT CAST(sum(greatest(0, p.stock - coalesce(a.units, 0))) AS BIGINT) AS total_stock,
           CAST(count(*) AS BIGINT) AS product_count
    FROM products p LEFT JOIN all_time a ON p.id = a.product_id
), months AS (
    SELECT unnest(generate_series(min(date_trunc('month', order_date AT TIME ZONE 'UTC')),
                                  max(date_trunc('month', order_date AT TIME ZONE 'UTC')), INTERVAL 1 MONTH))::DATE AS month
    FROM shop_orders
), sales AS (
    SELECT l.month, sum(l.q * p.price) AS revenue, sum(l.q) AS units
    FROM live l JOIN products p ON p.id = l.product_id GROUP BY l.month
), refunds AS (
    SELECT date_trunc('month', sold_at AT TIME ZONE 'UTC')::DATE AS month, sum(total_revenue) AS refunded
    FROM (SELECT DISTINCT * FROM sales_log) WHERE refunded GROUP BY 1
)
SELECT m.month, CAST(coalesce(s.revenue, 0) AS DECIMAL(38, 2)) AS total_revenue,
       CAST(coalesce(s.units, 0) AS BIGINT) AS total_units,
       CAST(coalesce(r.refunded, 0) AS DECIMAL(38, 2)) AS total_refunded, st.total_stock, st.product_count
FROM months m CROSS JOIN stock st LEFT JOIN sales s ON s.month = m.month LEFT JOIN refunds r ON r.month = m.month
