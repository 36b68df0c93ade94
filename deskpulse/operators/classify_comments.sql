-- Each comment labelled by its author's role, with the previous public commenter's label.
WITH c AS (
    SELECT c.source_relation, c.ticket_id, c.id AS comment_id, c.created, c.public AS is_public,
           CASE WHEN u.role IN ('end-user', 'not set') THEN 'external_comment'
                WHEN u.role IN ('agent', 'admin') THEN 'internal_comment'
                ELSE 'unknown' END AS commenter_role
    FROM ticket_comment c
    JOIN users u ON u.source_relation = c.source_relation AND u.id = c.user_id
)
SELECT source_relation, ticket_id, comment_id, created AT TIME ZONE 'UTC' AS created_at, is_public, commenter_role,
       CASE WHEN is_public = false THEN 'non_public_comment'
            ELSE coalesce(last_value(CASE WHEN is_public THEN commenter_role END IGNORE NULLS) OVER (
                     PARTITION BY source_relation, ticket_id ORDER BY created, commenter_role, comment_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'first_comment') END AS previous_commenter_role,
       coalesce(count(*) FILTER (WHERE is_public = false) OVER (
           PARTITION BY source_relation, ticket_id ORDER BY created, commenter_role, comment_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS previous_internal_comment_count,
       max(created) OVER (PARTITION BY source_relation, ticket_id) AT TIME ZONE 'UTC' AS last_comment_at
FROM c
