-- Routes of finished tickets through the statuses, per type and priority.
WITH statuses AS (
  SELECT source_relation, ticket_id, updated, value,
         row_number() OVER (PARTITION BY source_relation, ticket_id ORDER BY updated, value, user_id NULLS FIRST) AS n
  FROM ticket_field_history
  WHERE field_name = 'status' AND value IS NOT NULL
), marked AS (
  SELECT *, lag(value) OVER (PARTITION BY source_relation, ticket_id ORDER BY n) AS before FROM statuses
), paths AS (
  SELECT source_relation, ticket_id, string_agg(value, ' > ' ORDER BY n) AS path,
         (epoch_us(max(updated)) - epoch_us(min(updated))) / 60000000.0 AS minutes
  FROM marked WHERE before IS DISTINCT FROM value
  GROUP BY source_relation, ticket_id
), finished AS (
  SELECT DISTINCT source_relation, id AS ticket_id, lower(trim(type)) AS ticket_type, priority
  FROM ticket WHERE status IN ('solved', 'closed')
)
SELECT source_relation, ticket_type, priority, path, count(*) AS ticket_count,
       count(*) / sum(count(*)) OVER (PARTITION BY source_relation, ticket_type, priority) AS path_share,
       median(minutes) AS median_minutes
FROM paths JOIN finished USING (source_relation, ticket_id)
GROUP BY source_relation, ticket_type, priority, path
