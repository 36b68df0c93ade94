-- Staged users without an internal-user rule: roles unchanged.
SELECT source_relation, id AS user_id, name, email, role, active AS is_active, suspended AS is_suspended,
       organization_id, time_zone, locale, created_at AT TIME ZONE 'UTC' AS created_at,
       last_login_at AT TIME ZONE 'UTC' AS last_login_at, coalesce(is_deleted, false) AS is_deleted
FROM users
