-- Calendar minutes per status group and ticket.
WITH s AS (
    SELECT source_relation, ticket_id, value AS status, updated AS a,
           lead(updated) OVER (PARTITION BY source_relation, ticket_id
                               ORDER BY updated, value NULLS FIRST, user_id NULLS FIRST) AS b
    FROM ticket_field_history
    WHERE field_name = 'status'
), m AS (
    SELECT source_relation, ticket_id, status,
           CAST(floor(epoch(coalesce(b, TIMESTAMPTZ '2024-04-01 00:00:00+00')) / 60) - floor(epoch(a) / 60) AS BIGINT) AS minutes
    FROM s
)
SELECT source_relation, ticket_id,
       CAST(coalesce(sum(minutes) FILTER (WHERE status IN ('pending')), 0) AS BIGINT) AS agent_wait_time_in_minutes,
       CAST(coalesce(sum(minutes) FILTER (WHERE status IN ('new', 'open', 'hold')), 0) AS BIGINT) AS requester_wait_time_in_minutes,
       CAST(coalesce(sum(minutes) FILTER (WHERE status IN ('new', 'open', 'hold', 'pending')), 0) AS BIGINT) AS solve_time_in_minutes,
       CAST(coalesce(sum(minutes) FILTER (WHERE status IN ('new', 'open')), 0) AS BIGINT) AS agent_work_time_in_minutes,
       CAST(coalesce(sum(minutes) FILTER (WHERE status IN ('hold')), 0) AS BIGINT) AS on_hold_time_in_minutes,
       CAST(coalesce(sum(minutes) FILTER (WHERE status IN ('new')), 0) AS BIGINT) AS new_status_duration_in_minutes,
       CAST(coalesce(sum(minutes) FILTER (WHERE status IN ('open')), 0) AS BIGINT) AS open_status_duration_in_minutes
FROM m
GROUP BY source_relation, ticket_id
