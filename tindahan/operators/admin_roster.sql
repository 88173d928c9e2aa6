-- Admins that are users: the main admin first, then oldest first, with labels.
SELECT CAST(row_number() OVER (ORDER BY a.role = 'super_admin' DESC, a.created_at, a.id) AS INTEGER) AS roster_pos,
       a.id, u.email, a.role, a.created_at,
       CASE WHEN a.role = 'super_admin' THEN 'Main Admin' ELSE 'Co-Admin' END AS label
FROM admins a JOIN shop_users u ON u.id = a.id
