-- Fractional minutes a ticket waited unassigned before each assignment, summed.
WITH a AS (
    SELECT source_relation, ticket_id, updated,
           lag(updated) OVER w AS previous_updated, lag(value) OVER w AS previous_value,
           row_number() OVER w AS rn
    FROM ticket_field_history
    WHERE field_name = 'assignee_id'
    WINDOW w AS (PARTITION BY source_relation, ticket_id ORDER BY updated, value NULLS FIRST, user_id NULLS FIRST)
)
SELECT a.source_relation, a.ticket_id,
       sum(CASE WHEN a.rn = 1 THEN (epoch(a.updated) - epoch(t.created_at)) / 60.0
                WHEN a.previous_value IS NULL THEN (epoch(a.updated) - epoch(a.previous_updated)) / 60.0 END)
           AS ticket_unassigned_duration_calendar_minutes
FROM a
LEFT JOIN ticket t ON t.source_relation = a.source_relation AND t.id = a.ticket_id
GROUP BY a.source_relation, a.ticket_id
