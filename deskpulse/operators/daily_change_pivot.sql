-- Per ticket and change day, the last value of each tracked field changed that day.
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
SELECT * FROM changed_days
