-- Whole calendar minutes from creation and from assignment to the first and last solve.
WITH s AS (
    SELECT source_relation, ticket_id,
           coalesce(min(updated) FILTER (WHERE value = 'solved'), min(updated) FILTER (WHERE value = 'closed')) AS first_solved_at,
           coalesce(max(updated) FILTER (WHERE value = 'solved'), max(updated) FILTER (WHERE value = 'closed')) AS last_solved_at
    FROM ticket_field_history
    WHERE field_name = 'status'
    GROUP BY source_relation, ticket_id
), a AS (
    SELECT source_relation, ticket_id,
           arg_min(updated, (updated, value IS NOT NULL, value, user_id IS NOT NULL, user_id)) AS first_assigned_at,
           arg_max(updated, (updated, value IS NOT NULL, value, user_id IS NOT NULL, user_id)) AS last_assigned_at
    FROM ticket_field_history
    WHERE field_name = 'assignee_id'
    GROUP BY source_relation, ticket_id
)
SELECT t.source_relation, t.id AS ticket_id,
       CAST(floor(epoch(s.first_solved_at) / 60) - floor(epoch(t.created_at) / 60) AS BIGINT) AS first_resolution_calendar_minutes,
       CAST(floor(epoch(s.last_solved_at) / 60) - floor(epoch(t.created_at) / 60) AS BIGINT) AS final_resolution_calendar_minutes,
       CAST(floor(epoch(s.last_solved_at) / 60) - floor(epoch(a.first_assigned_at) / 60) AS BIGINT) AS first_assignment_to_resolution_calendar_minutes,
       CAST(floor(epoch(s.last_solved_at) / 60) - floor(epoch(a.last_assigned_at) / 60) AS BIGINT) AS last_assignment_to_resolution_calendar_minutes
FROM ticket t
LEFT JOIN s ON s.source_relation = t.source_relation AND s.ticket_id = t.id
LEFT JOIN a ON a.source_relation = t.source_relation AND a.ticket_id = t.id
