-- Each signed-in viewer's own buyer and admin rows.
WITH v AS (SELECT DISTINCT actor_id AS viewer_id FROM account_requests WHERE actor_id IS NOT NULL)
SELECT v.viewer_id, b.username, b.contact_number, b.email, a.role
FROM v LEFT JOIN buyers b ON b.id = v.viewer_id LEFT JOIN admins a ON a.id = v.viewer_id
