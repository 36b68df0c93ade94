-- Days of the daily history: from the first ticket (within 50 years of 2024-04-01) to a week after 2024-04-01.
WITH bounds AS (
    SELECT coalesce(CAST(min(created_at) FILTER (WHERE created_at >= TIMESTAMPTZ '1974-04-01 00:00:00+00') AT TIME ZONE 'UTC' AS DATE),
                    DATE '2024-03-01') AS first_day,
           DATE '2024-04-08' AS last_day
    FROM ticket
), spine AS (
    SELECT CAST(g AS DATE) AS date_day
    FROM bounds, generate_series(CAST(first_day AS TIMESTAMP), CAST(last_day AS TIMESTAMP), INTERVAL 1 DAY) AS s(g)
), ticket_days AS (
    SELECT t.source_relation, t.id AS ticket_id, s.date_day
    FROM ticket t
    JOIN spine s
      ON s.date_day >= CAST(t.created_at AT TIME ZONE 'UTC' AS DATE)
     AND s.date_day <= CASE WHEN t.status IS NULL OR t.status = 'closed' THEN CAST(t.updated_at AT TIME ZONE 'UTC' AS DATE)
                            ELSE DATE '2024-04-01' END
)
SELECT date_day FROM spine
