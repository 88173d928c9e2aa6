-- Item count and amount due per open cart, lines as stored.
SELECT cart_id, CAST(sum(quantity) AS BIGINT) AS total_items,
       CAST(sum(quantity * price) AS DECIMAL(38, 2)) AS grand_total
FROM cart_lines GROUP BY cart_id
