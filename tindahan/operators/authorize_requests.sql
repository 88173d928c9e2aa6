-- Every request with the actor's roles and whether the action is allowed.
WITH r AS (
    SELECT DISTINCT 'shop_requests' AS source, request_id, action, actor_id, CAST(NULL AS VARCHAR) AS user_id FROM shop_requests
    UNION ALL
    SELECT DISTINCT 'account_requests', request_id, action, actor_id, user_id FROM account_requests
), roles AS (
    SELECT id, bool_or(role = 'super_admin') AS sup FROM admins GROUP BY id
)
SELECT r.source, r.request_id, r.action, roles.id IS NOT NULL AS is_admin, coalesce(roles.sup, false) AS is_super_admin,
       CASE WHEN r.action IN ('checkout', 'signup') THEN true
            WHEN r.action IN ('refund', 'cancel') THEN roles.id IS NOT NULL
            WHEN r.action = 'update_profile' THEN coalesce(r.actor_id = r.user_id, false)
            WHEN r.action IN ('promote', 'demote', 'set_banned', 'delete') THEN coalesce(roles.sup, false)
            ELSE false END AS allowed
FROM r LEFT JOIN roles ON roles.id = r.actor_id
