-- The level after every change, held sales counted anew at each, then runs of levels without a unit.
WITH sales AS (
    SELECT DISTINCT sale_id, product_id, quantity, sold_at, CASE WHEN refunded THEN refunded_at END AS returned_at
    FROM sales_log
    WHERE NOT refunded OR refunded_at IS NOT NULL
), moments AS (
    SELECT id AS product_id, stock, CAST(NULL AS TIMESTAMPTZ) AS moment FROM products
    UNION
    SELECT id, stock, unnest([sold_at, returned_at]) FROM products JOIN sales ON id = product_id
), levels AS (
    SELECT m.product_id, m.moment, any_value(m.stock) - coalesce(sum(s.quantity), 0) <= 0 AS is_out
    FROM moments m LEFT JOIN sales s
      ON s.product_id = m.product_id AND s.sold_at <= m.moment AND (s.returned_at IS NULL OR s.returned_at > m.moment)
    GROUP BY ALL
), turns AS (
    SELECT *, lag(is_out, 1, false) OVER (PARTITION BY product_id ORDER BY moment NULLS FIRST) AS was_out FROM levels
    QUALIFY is_out <> was_out
), periods AS (
    SELECT *, lead(moment) OVER (PARTITION BY product_id ORDER BY moment NULLS FIRST) AS until FROM turns
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY moment NULLS FIRST) AS period, moment AS sold_out_from, until AS sold_out_to
FROM periods
WHERE is_out
