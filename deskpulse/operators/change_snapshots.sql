-- Full tracked-field state of each ticket on each day a tracked field changed.
WITH last_of_day AS (
    SELECT source_relation, ticket_id, field_name, CAST(updated AT TIME ZONE 'UTC' AS DATE) AS date_day,
           arg_max_null(value, (updated, value IS NOT NULL, value, user_id IS NOT NULL, user_id)) AS value
    FROM ticket_field_history
    WHERE field_name IN ('status', 'assignee_id', 'priority')
    GROUP BY ALL
), changed_days AS (
    SELECT source_relation, ticket_id, date_day,
           max(value) FILTER (WHERE field_name = 'status') AS status,
           bool_or(field_name = 'status') AS status_changed,
           max(value) FILTER (WHERE field_name = 'assignee_id') AS assignee_id,
           bool_or(field_name = 'assignee_id') AS assignee_id_changed,
           max(value) FILTER (WHERE field_name = 'priority') AS priority,
           bool_or(field_name = 'priority') AS priority_changed
    FROM last_of_day
    GROUP BY source_relation, ticket_id, date_day
)
SELECT p.source_relation, p.ticket_id, p.date_day AS valid_from,
       (SELECT q.status FROM changed_days q WHERE q.source_relation = p.source_relation AND q.ticket_id = p.ticket_id
          AND q.status_changed AND q.date_day <= p.date_day ORDER BY q.date_day DESC LIMIT 1) AS status,
       (SELECT q.assignee_id FROM changed_days q WHERE q.source_relation = p.source_relation AND q.ticket_id = p.ticket_id
          AND q.assignee_id_changed AND q.date_day <= p.date_day ORDER BY q.date_day DESC LIMIT 1) AS assignee_id,
       (SELECT q.priority FROM changed_days q WHERE q.source_relation = p.source_relation AND q.ticket_id = p.ticket_id
          AND q.priority_changed AND q.date_day <= p.date_day ORDER BY q.date_day DESC LIMIT 1) AS priority
FROM changed_days p
