-- The catalog listed by id with a null price as 0.00.
SELECT id, title, category, coalesce(price, 0.00::DECIMAL(10, 2)) AS price, stock, image, date_added
FROM products ORDER BY id
