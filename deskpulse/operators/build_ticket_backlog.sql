-- Unsolved tickets per day with channel, assignee name and priority.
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
), last_per_instant AS (
    -- Of several changes of one field in the same instant, the last in change order.
    SELECT c.source_relation, c.ticket_id, c.field_name, c.updated AT TIME ZONE 'UTC' AS updated,
           arg_max_null(c.value, (c.value IS NOT NULL, c.value, c.user_id IS NOT NULL, c.user_id)) AS value
    FROM ticket_field_history c
    JOIN ticket t ON t.source_relation = c.source_relation AND t.id = c.ticket_id
    WHERE c.field_name IN ('status', 'assignee_id', 'priority') AND c.updated < TIMESTAMPTZ '2024-04-01 00:00:00+00'
    GROUP BY ALL
), daily AS (
    SELECT d.source_relation, d.ticket_id, d.date_day,
           (SELECT value FROM last_per_instant c WHERE c.source_relation = d.source_relation AND c.ticket_id = d.ticket_id
              AND c.field_name = 'status' AND c.updated < CAST(d.date_day + 1 AS TIMESTAMP) ORDER BY c.updated DESC LIMIT 1) AS status,
           (SELECT value FROM last_per_instant c WHERE c.source_relation = d.source_relation AND c.ticket_id = d.ticket_id
              AND c.field_name = 'assignee_id' AND c.updated < CAST(d.date_day + 1 AS TIMESTAMP) ORDER BY c.updated DESC LIMIT 1) AS assignee_id,
           (SELECT value FROM last_per_instant c WHERE c.source_relation = d.source_relation AND c.ticket_id = d.ticket_id
              AND c.field_name = 'priority' AND c.updated < CAST(d.date_day + 1 AS TIMESTAMP) ORDER BY c.updated DESC LIMIT 1) AS priority
    FROM ticket_days d
)
SELECT d.source_relation, d.ticket_id, d.date_day, d.status, t.via_channel AS created_channel, u.name AS assignee_name, d.priority
FROM daily d
JOIN ticket t ON t.source_relation = d.source_relation AND t.id = d.ticket_id
LEFT JOIN users u ON u.source_relation = d.source_relation AND u.id = TRY_CAST(d.assignee_id AS BIGINT)
WHERE d.status NOT IN ('closed', 'solved', 'deleted')
