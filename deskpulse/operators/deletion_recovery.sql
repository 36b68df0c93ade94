-- Deletions, recoveries from deletion and the last status change per ticket.
WITH s AS (
    SELECT source_relation, ticket_id, value AS status, updated,
           lag(value) OVER (PARTITION BY source_relation, ticket_id
                            ORDER BY updated, value NULLS FIRST, user_id NULLS FIRST) AS previous_status,
           row_number() OVER (PARTITION BY source_relation, ticket_id
                              ORDER BY updated, value NULLS FIRST, user_id NULLS FIRST) AS rn
    FROM ticket_field_history
    WHERE field_name = 'status'
)
SELECT source_relation, ticket_id,
       count(*) FILTER (WHERE status = 'deleted') AS total_deleted_count,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'deleted' AND rn > 1 AND previous_status = 'deleted') AS total_recovered_count,
       max(updated) AT TIME ZONE 'UTC' AS last_status_assignment_date
FROM s
GROUP BY source_relation, ticket_id
