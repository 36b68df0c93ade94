-- First and last solve, resolutions and reopens per ticket.
WITH s AS (
    SELECT source_relation, ticket_id, value AS status, updated
    FROM ticket_field_history
    WHERE field_name = 'status'
), g AS (
    SELECT source_relation, ticket_id,
           min(updated) FILTER (WHERE status = 'solved') AS first_solved,
           max(updated) FILTER (WHERE status = 'solved') AS last_solved,
           min(updated) FILTER (WHERE status = 'closed') AS first_closed,
           max(updated) FILTER (WHERE status = 'closed') AS last_closed,
           count(*) FILTER (WHERE status = 'solved') AS solves
    FROM s
    GROUP BY source_relation, ticket_id
)
SELECT source_relation, ticket_id,
       coalesce(first_solved, first_closed) AT TIME ZONE 'UTC' AS first_solved_at,
       coalesce(last_solved, last_closed) AT TIME ZONE 'UTC' AS last_solved_at,
       CASE WHEN first_solved IS NOT NULL OR first_closed IS NOT NULL THEN solves END AS count_resolutions,
       CASE WHEN first_solved IS NOT NULL OR first_closed IS NOT NULL THEN greatest(solves - 1, 0) END AS count_reopens
FROM g
