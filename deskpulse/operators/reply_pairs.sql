-- Each customer wait paired with the agent reply that ends it; the first wait is timed from ticket creation.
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
), pub AS (
    SELECT *, row_number() OVER (PARTITION BY source_relation, ticket_id ORDER BY created, commenter_role, comment_id) AS prn
    FROM cc
    WHERE is_public
), waits AS (
    SELECT source_relation, ticket_id, created AS opened_at, prn = 1 AS is_first, commenter_role, previous_internal_comment_count
    FROM pub
    WHERE prn = 1 OR (commenter_role = 'external_comment' AND previous_commenter_role <> 'external_comment')
), replies AS (
    SELECT source_relation, ticket_id, created FROM cc WHERE is_public AND commenter_role = 'internal_comment'
), pairs AS (
    SELECT w.source_relation, w.ticket_id, w.opened_at, w.is_first,
           CASE WHEN w.is_first AND w.commenter_role = 'internal_comment' AND w.previous_internal_comment_count > 0
                THEN w.opened_at
                ELSE (SELECT min(r.created) FROM replies r
                      WHERE r.source_relation = w.source_relation AND r.ticket_id = w.ticket_id AND r.created > w.opened_at)
           END AS responded_at
    FROM waits w
), timed AS (
    SELECT p.*, (epoch(p.responded_at) - epoch(CASE WHEN p.is_first THEN t.created_at ELSE p.opened_at END)) / 60.0 AS minutes
    FROM pairs p
    LEFT JOIN ticket t ON t.source_relation = p.source_relation AND t.id = p.ticket_id
)
SELECT source_relation, ticket_id, opened_at AT TIME ZONE 'UTC' AS end_user_comment_created_at,
       responded_at AT TIME ZONE 'UTC' AS agent_responded_at, is_first AS is_first_comment,
       minutes AS reply_time_calendar_minutes
FROM timed
