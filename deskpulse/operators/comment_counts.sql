-- Seven comment counts per ticket.
WITH c AS (
    SELECT c.source_relation, c.ticket_id, c.id AS comment_id, c.user_id, c.created, c.public AS is_public,
           CASE WHEN u.role IN ('end-user', 'not set') THEN 'external_comment'
                WHEN u.role IN ('agent', 'admin') THEN 'internal_comment'
                ELSE 'unknown' END AS commenter_role
    FROM ticket_comment c
    JOIN users u ON u.source_relation = c.source_relation AND u.id = c.user_id
), cc AS (
    SELECT *,
           CASE WHEN is_public = false THEN 'non_public_comment'
                ELSE coalesce(last_value(CASE WHEN is_public THEN commenter_role END IGNORE NULLS) OVER (
                         PARTITION BY source_relation, ticket_id ORDER BY created, commenter_role, comment_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'first_comment') END AS previous_commenter_role,
           coalesce(count(*) FILTER (WHERE is_public = false) OVER (
               PARTITION BY source_relation, ticket_id ORDER BY created, commenter_role, comment_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS previous_internal_comment_count
    FROM c
)
SELECT source_relation, ticket_id,
       count(*) FILTER (WHERE is_public AND commenter_role = 'internal_comment') AS count_public_agent_comments,
       count(*) FILTER (WHERE commenter_role = 'internal_comment') AS count_agent_comments,
       count(*) FILTER (WHERE commenter_role = 'external_comment') AS count_end_user_comments,
       count(*) FILTER (WHERE is_public) AS count_public_comments,
       count(*) FILTER (WHERE is_public = false) AS count_internal_comments,
       count(*) AS total_comments,
       count(*) FILTER (WHERE is_public AND commenter_role = 'internal_comment' AND previous_commenter_role <> 'first_comment') AS count_agent_replies
FROM cc
GROUP BY source_relation, ticket_id
