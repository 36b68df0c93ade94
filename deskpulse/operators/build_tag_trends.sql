-- New tickets per tag and day against the 28 days before.
WITH created AS (
  SELECT DISTINCT source_relation, id AS ticket_id, (created_at AT TIME ZONE 'UTC')::DATE AS day FROM ticket
), first_days AS (SELECT source_relation, min(day) AS first_day FROM created GROUP BY source_relation
), days AS (
  SELECT source_relation, lower(trim(tag)) AS tag, day, count(DISTINCT ticket_id) AS n
  FROM ticket_tag JOIN created USING (source_relation, ticket_id)
  WHERE tag IS NOT NULL
  GROUP BY ALL
), usual AS (
  SELECT d.source_relation, d.tag, d.day, d.n, avg(coalesce(p.n, 0)) AS mean, stddev_pop(coalesce(p.n, 0)) AS deviation
  FROM days d CROSS JOIN range(1, 29) back(i)
  LEFT JOIN days p ON p.source_relation = d.source_relation AND p.tag = d.tag AND p.day = d.day - back.i::INT
  GROUP BY ALL
), known AS (
  SELECT u.source_relation, tag, day, n, CASE WHEN day - first_day >= 28 THEN mean END AS mean,
         CASE WHEN day - first_day >= 28 THEN deviation END AS deviation
  FROM usual u JOIN first_days USING (source_relation)
)
SELECT source_relation, tag, day AS created_date, n AS ticket_count, mean AS usual_count, deviation AS usual_deviation,
       coalesce(n >= 5 AND n > mean + 3 * deviation, false) AS is_spike
FROM known
