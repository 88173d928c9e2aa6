-- All users with role, username, ban state on 2026-07-01 and display labels, oldest first.
WITH d AS (
    SELECT u.id, u.email, a.role AS admin_role, b.username,
           coalesce(u.banned_until > TIMESTAMPTZ '2026-07-01 00:00:00+00', false) AS banned, u.created_at
    FROM shop_users u LEFT JOIN admins a ON a.id = u.id LEFT JOIN buyers b ON b.id = u.id
)
SELECT id, email, admin_role, username, banned, created_at,
       CASE WHEN admin_role = 'super_admin' THEN 'Main Admin' WHEN admin_role = 'admin' THEN 'Co-Admin' ELSE 'Buyer' END AS user_type,
       CASE WHEN banned THEN 'Disabled' ELSE 'Active' END AS status,
       coalesce(CASE WHEN coalesce(admin_role NOT IN ('super_admin', 'admin'), true) THEN nullif(username, '') END,
                nullif(email, ''), 'Account') AS display_name
FROM d ORDER BY created_at, id
