-- Age of the latest sync of the checked sources at 2024-04-01, with a pass, warn or error status.
WITH latest AS (
    SELECT 'ticket' AS table_name, max(synced_at) AS synced FROM ticket
    UNION ALL SELECT 'ticket_comment', max(synced_at) FROM ticket_comment
    UNION ALL SELECT 'schedule', max(synced_at) FROM schedule
), aged AS (
    SELECT table_name, synced, (epoch(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch(synced)) / 3600.0 AS age_hours
    FROM latest
)
SELECT table_name, synced AT TIME ZONE 'UTC' AS latest_synced_at, age_hours,
       CASE WHEN age_hours > 168 THEN 'error' WHEN age_hours > 72 THEN 'warn' ELSE 'pass' END AS status
FROM aged
