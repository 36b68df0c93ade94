-- Null counts of required key columns, only for columns that have some.
WITH counts AS (
    SELECT 'ticket' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_count FROM ticket
    UNION ALL SELECT 'ticket', 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM ticket
    UNION ALL SELECT 'ticket_comment', 'id', count(*) FILTER (WHERE id IS NULL) FROM ticket_comment
    UNION ALL SELECT 'ticket_comment', 'ticket_id', count(*) FILTER (WHERE ticket_id IS NULL) FROM ticket_comment
    UNION ALL SELECT 'ticket_field_history', 'ticket_id', count(*) FILTER (WHERE ticket_id IS NULL) FROM ticket_field_history
    UNION ALL SELECT 'ticket_field_history', 'field_name', count(*) FILTER (WHERE field_name IS NULL) FROM ticket_field_history
    UNION ALL SELECT 'ticket_field_history', 'updated', count(*) FILTER (WHERE updated IS NULL) FROM ticket_field_history
    UNION ALL SELECT 'users', 'id', count(*) FILTER (WHERE id IS NULL) FROM users
    UNION ALL SELECT 'schedule', 'id', count(*) FILTER (WHERE id IS NULL) FROM schedule
)
SELECT table_name, column_name, null_count FROM counts WHERE null_count > 0
