-- One-, two- and multi-touch flags of solved or closed tickets.
WITH counts AS (
    SELECT c.source_relation, c.ticket_id,
           count(*) FILTER (WHERE c.public AND u.role IN ('agent', 'admin')
                             AND u.role NOT IN ('end-user', 'not set')) AS public_agent_comments
    FROM ticket_comment c
    JOIN users u ON u.source_relation = c.source_relation AND u.id = c.user_id
    GROUP BY c.source_relation, c.ticket_id
)
SELECT t.source_relation, t.id AS ticket_id,
       coalesce(t.status IN ('solved', 'closed') AND n.public_agent_comments = 1, false) AS is_one_touch_resolution,
       coalesce(t.status IN ('solved', 'closed') AND n.public_agent_comments = 2, false) AS is_two_touch_resolution,
       coalesce(t.status IN ('solved', 'closed') AND n.public_agent_comments NOT IN (1, 2), false) AS is_multi_touch_resolution
FROM ticket t
LEFT JOIN counts n ON n.source_relation = t.source_relation AND n.ticket_id = t.id
