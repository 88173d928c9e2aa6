-- Products in the category ' SEWN', compared stripped and lower-cased.
SELECT * FROM products
WHERE lower(regexp_replace(coalesce(category, ''), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) = 'sewn'
