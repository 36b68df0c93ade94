-- Monthly transfers between support groups.
WITH assigned AS (
  SELECT source_relation, ticket_id, updated AT TIME ZONE 'UTC' AS moment, TRY_CAST(value AS BIGINT) AS grp,
         row_number() OVER (PARTITION BY source_relation, ticket_id ORDER BY updated, value NULLS FIRST, user_id NULLS FIRST) AS n
  FROM ticket_field_history
  WHERE field_name = 'group_id' AND TRY_CAST(value AS BIGINT) IS NOT NULL
), marked AS (
  SELECT *, lag(grp) OVER w AS from_grp FROM assigned WINDOW w AS (PARTITION BY source_relation, ticket_id ORDER BY n)
), stays AS (
  SELECT *, lag(moment) OVER (PARTITION BY source_relation, ticket_id ORDER BY n) AS since,
         row_number() OVER (PARTITION BY source_relation, ticket_id, grp ORDER BY n) > 1 AS returns
  FROM marked WHERE from_grp IS DISTINCT FROM grp
), names AS (SELECT source_relation, id, any_value(name) AS name FROM agent_group GROUP BY ALL)
SELECT s.source_relation, date_trunc('month', moment)::DATE AS transfer_month, from_grp AS from_group_id, grp AS to_group_id,
       any_value(f.name) AS from_group_name, any_value(t.name) AS to_group_name, count(*) AS transfer_count,
       count(DISTINCT ticket_id) AS ticket_count, count(*) FILTER (returns) AS return_count,
       median((epoch_us(moment) - epoch_us(since)) / 60000000.0) AS median_stay_minutes
FROM stays s
LEFT JOIN names f ON f.source_relation = s.source_relation AND f.id = from_grp
LEFT JOIN names t ON t.source_relation = s.source_relation AND t.id = grp
WHERE from_grp IS NOT NULL
GROUP BY s.source_relation, transfer_month, from_group_id, to_group_id
