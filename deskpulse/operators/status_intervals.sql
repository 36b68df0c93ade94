-- Status spells with whole-minute durations; the current spell runs to 2024-04-01.
WITH s AS (
    SELECT source_relation, ticket_id, value AS status, updated AS a,
           lead(updated) OVER (PARTITION BY source_relation, ticket_id
                               ORDER BY updated, value NULLS FIRST, user_id NULLS FIRST) AS b
    FROM ticket_field_history
    WHERE field_name = 'status'
)
SELECT source_relation, ticket_id, status, a AT TIME ZONE 'UTC' AS valid_starting_at, b AT TIME ZONE 'UTC' AS valid_ending_at,
       CAST(floor(epoch(coalesce(b, TIMESTAMPTZ '2024-04-01 00:00:00+00')) / 60) - floor(epoch(a) / 60) AS BIGINT)
           AS status_duration_calendar_minutes
FROM s
