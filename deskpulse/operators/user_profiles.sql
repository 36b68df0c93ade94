-- Internal-role flag per user.
SELECT source_relation, id AS user_id, role, coalesce(role IN ('agent', 'admin'), false) AS is_internal_role,
       CAST(NULL AS VARCHAR) AS user_tags
FROM users
