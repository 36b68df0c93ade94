-- First and last assignee, number of assignments and distinct assignees per ticket.
WITH a AS (
    SELECT source_relation, ticket_id, value, updated,
           row_number() OVER (PARTITION BY source_relation, ticket_id
                              ORDER BY updated, value NULLS FIRST, user_id NULLS FIRST) AS rn,
           count(*) OVER (PARTITION BY source_relation, ticket_id) AS n
    FROM ticket_field_history
    WHERE field_name = 'assignee_id'
)
SELECT source_relation, ticket_id,
       max(value) FILTER (WHERE rn = 1) AS first_assignee_id,
       max(updated) FILTER (WHERE rn = 1) AT TIME ZONE 'UTC' AS first_agent_assignment_date,
       max(value) FILTER (WHERE rn = n) AS last_assignee_id,
       max(updated) FILTER (WHERE rn = n) AT TIME ZONE 'UTC' AS last_agent_assignment_date,
       count(value) AS assignee_stations_count,
       count(DISTINCT value) AS unique_assignee_count
FROM a
GROUP BY source_relation, ticket_id
