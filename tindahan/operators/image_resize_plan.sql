-- Stored photo size: refuse files over 10 MiB, fit the longer side in 900 without enlarging.
SELECT request_id, image_bytes > 10485760 AS rejected,
       CASE WHEN image_bytes > 10485760 THEN NULL
            WHEN image_width <= 900 AND image_height <= 900 THEN image_width
            WHEN image_width > image_height THEN 900
            ELSE CAST(floor(image_width::DOUBLE * 900 / image_height + 0.5) AS INTEGER) END AS target_width,
       CASE WHEN image_bytes > 10485760 THEN NULL
            WHEN image_width <= 900 AND image_height <= 900 THEN image_height
            WHEN image_width > image_height THEN CAST(floor(image_height::DOUBLE * 900 / image_width + 0.5) AS INTEGER)
            ELSE 900 END AS target_height
FROM product_submissions
WHERE image_bytes IS NOT NULL AND image_width IS NOT NULL AND image_height IS NOT NULL
