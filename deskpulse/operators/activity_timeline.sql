-- Field-change intervals and comment intervals of each ticket in one relation.
WITH changes AS (
    SELECT source_relation, ticket_id, field_name, value, user_id, CAST(NULL AS BOOLEAN) AS is_public,
           updated AS a,
           lead(updated) OVER (PARTITION BY source_relation, ticket_id, field_name
                               ORDER BY updated, value NULLS FIRST, user_id NULLS FIRST) AS b
    FROM ticket_field_history
), comments AS (
    SELECT source_relation, ticket_id, 'comment' AS field_name, body AS value, user_id, public AS is_public,
           created AS a,
           lead(created) OVER (PARTITION BY source_relation, ticket_id ORDER BY created, id) AS b
    FROM ticket_comment
), timeline AS (
    SELECT * FROM changes UNION ALL SELECT * FROM comments
)
SELECT x.source_relation, x.ticket_id, x.field_name, x.value, x.user_id, x.is_public,
       x.a AT TIME ZONE 'UTC' AS valid_starting_at, x.b AT TIME ZONE 'UTC' AS valid_ending_at,
       CAST(t.created_at AT TIME ZONE 'UTC' AS DATE) AS ticket_created_date
FROM timeline x
LEFT JOIN ticket t ON t.source_relation = x.source_relation AND t.id = x.ticket_id
