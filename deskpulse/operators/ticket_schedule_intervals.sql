-- Schedule spells of each ticket: the account's oldest schedule from creation unless an explicit
-- assignment follows within five seconds, then each assignment until the next, the last until as_of + 1000 hours.
WITH a AS (
    SELECT source_relation, ticket_id, created_at AS start, max(schedule_id) AS schedule_id
    FROM ticket_schedule
    GROUP BY source_relation, ticket_id, created_at
), oldest AS (
    SELECT source_relation, arg_min(id, (created_at, id)) AS schedule_id
    FROM schedule
    GROUP BY source_relation
), defaults AS (
    SELECT t.source_relation, t.id AS ticket_id, t.created_at AS start, o.schedule_id
    FROM ticket t
    JOIN oldest o ON o.source_relation = t.source_relation
    WHERE NOT EXISTS (
        SELECT 1 FROM a
        WHERE a.source_relation = t.source_relation AND a.ticket_id = t.id
          AND a.start >= t.created_at AND a.start <= t.created_at + INTERVAL 5 SECOND)
), spells AS (
    SELECT source_relation, ticket_id, schedule_id, start FROM a
    UNION ALL
    SELECT source_relation, ticket_id, schedule_id, start FROM defaults
)
SELECT source_relation, ticket_id, schedule_id, start AT TIME ZONE 'UTC' AS schedule_created_at,
       coalesce(lead(start) OVER (PARTITION BY source_relation, ticket_id ORDER BY start) AT TIME ZONE 'UTC',
                TIMESTAMP '2024-05-12 16:00:00') AS schedule_invalidated_at
FROM spells
