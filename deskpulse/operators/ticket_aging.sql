-- Age of unsolved tickets and time since the last login of active requesters and assignees, at 2024-04-01.
SELECT t.source_relation, t.id AS ticket_id,
       CASE WHEN t.status IS NULL OR t.status NOT IN ('solved', 'closed') THEN
           CAST(floor(epoch(TIMESTAMPTZ '2024-04-01 00:00:00+00') / 60) - floor(epoch(t.created_at) / 60) AS BIGINT) END AS open_ticket_age_minutes,
       CASE WHEN t.status IS NULL OR t.status NOT IN ('solved', 'closed') THEN
           CAST(floor(epoch(TIMESTAMPTZ '2024-04-01 00:00:00+00') / 60) - floor(epoch(t.updated_at) / 60) AS BIGINT) END AS minutes_since_last_update,
       CASE WHEN r.active THEN
           CAST(floor(epoch(TIMESTAMPTZ '2024-04-01 00:00:00+00') / 60) - floor(epoch(r.last_login_at) / 60) AS BIGINT) END AS requester_minutes_since_last_login,
       CASE WHEN a.active THEN
           CAST(floor(epoch(TIMESTAMPTZ '2024-04-01 00:00:00+00') / 60) - floor(epoch(a.last_login_at) / 60) AS BIGINT) END AS assignee_minutes_since_last_login
FROM ticket t
LEFT JOIN users r ON r.source_relation = t.source_relation AND r.id = t.requester_id
LEFT JOIN users a ON a.source_relation = t.source_relation AND a.id = t.assignee_id
