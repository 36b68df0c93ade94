-- Timeline updates made by each ticket's current requester and assignee.
WITH timeline AS (
    SELECT source_relation, ticket_id, user_id, updated AS at FROM ticket_field_history
    UNION ALL
    SELECT source_relation, ticket_id, user_id, created AS at FROM ticket_comment
)
SELECT t.source_relation, t.id AS ticket_id,
       count(x.at) FILTER (WHERE x.user_id = t.requester_id) AS requester_ticket_update_count,
       max(x.at) FILTER (WHERE x.user_id = t.requester_id) AT TIME ZONE 'UTC' AS requester_ticket_last_update_at,
       count(x.at) FILTER (WHERE x.user_id = t.assignee_id) AS assignee_ticket_update_count,
       max(x.at) FILTER (WHERE x.user_id = t.assignee_id) AT TIME ZONE 'UTC' AS assignee_ticket_last_update_at
FROM ticket t
LEFT JOIN timeline x ON x.source_relation = t.source_relation AND x.ticket_id = t.id
GROUP BY t.source_relation, t.id
