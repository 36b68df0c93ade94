-- Reply metrics and people's roles per ticket, as the roles were at the time.
WITH lines AS (
    SELECT source_relation, source_id AS user_id, created_at, id,
           unnest(string_split_regex(lower(change_description), '\\n|\n')) AS line
    FROM audit_log WHERE source_type = 'user'
), changes AS (
    SELECT source_relation, user_id, created_at, id,
           trim(regexp_extract(line, 'support role changed from (.*?) to (.*)', 1)) AS old,
           trim(regexp_extract(line, 'support role changed from (.*?) to (.*)', 2)) AS new
    FROM lines WHERE line LIKE '%support role changed from%'
), ordered AS (
    SELECT *, row_number() OVER w AS n, lead(created_at) OVER w AS until
    FROM changes WHERE old <> new
    WINDOW w AS (PARTITION BY source_relation, user_id ORDER BY created_at, id)
), periods AS (
    SELECT source_relation, user_id, new AS role, created_at AS since, coalesce(until, TIMESTAMPTZ '9999-01-01 00:00:00+00') AS until FROM ordered
    UNION ALL
    SELECT source_relation, user_id, old, TIMESTAMPTZ '0001-01-01 00:00:00+00', created_at FROM ordered WHERE n = 1
    UNION ALL
    SELECT source_relation, id, role, TIMESTAMPTZ '0001-01-01 00:00:00+00', TIMESTAMPTZ '9999-01-01 00:00:00+00'
    FROM users u WHERE NOT EXISTS (SELECT 1 FROM ordered o WHERE o.source_relation = u.source_relation AND o.user_id = u.id)
), roles AS (
    SELECT p.* FROM periods p SEMI JOIN users u ON u.source_relation = p.source_relation AND u.id = p.user_id
), c AS (
    SELECT c.source_relation, c.ticket_id, c.id AS comment_id, c.user_id, c.created, c.public AS is_public,
           CASE WHEN r.role IN ('end-user', 'not set') THEN 'external_comment'
                WHEN r.role IS NULL THEN 'unknown' ELSE 'internal_comment' END AS commenter_role
    FROM ticket_comment c
    JOIN roles r ON r.source_relation = c.source_relation AND r.user_id = c.user_id AND c.created >= r.since AND c.created < r.until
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
), counts AS (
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
), times AS (
    SELECT source_relation, ticket_id,
           max(minutes) FILTER (WHERE is_first) AS first_reply_time_calendar_minutes,
           sum(minutes) AS total_reply_time_calendar_minutes
    FROM timed
    GROUP BY source_relation, ticket_id
)
SELECT t.source_relation, t.id AS ticket_id, rq.role AS requester_role, sb.role AS submitter_role, asg.role AS assignee_role,
       coalesce(count_public_agent_comments, 0) AS count_public_agent_comments,
       coalesce(count_agent_comments, 0) AS count_agent_comments,
       coalesce(count_end_user_comments, 0) AS count_end_user_comments,
       coalesce(count_public_comments, 0) AS count_public_comments,
       coalesce(count_internal_comments, 0) AS count_internal_comments,
       coalesce(total_comments, 0) AS total_comments,
       coalesce(count_agent_replies, 0) AS count_agent_replies,
       first_reply_time_calendar_minutes, total_reply_time_calendar_minutes
FROM ticket t
LEFT JOIN counts ON counts.source_relation = t.source_relation AND counts.ticket_id = t.id
LEFT JOIN times ON times.source_relation = t.source_relation AND times.ticket_id = t.id
LEFT JOIN roles rq ON rq.source_relation = t.source_relation AND rq.user_id = t.requester_id AND t.created_at >= rq.since AND t.created_at < rq.until
LEFT JOIN roles sb ON sb.source_relation = t.source_relation AND sb.user_id = t.submitter_id AND t.created_at >= sb.since AND t.created_at < sb.until
LEFT JOIN roles asg ON asg.source_relation = t.source_relation AND asg.user_id = t.assignee_id AND t.created_at >= asg.since AND t.created_at < asg.until
