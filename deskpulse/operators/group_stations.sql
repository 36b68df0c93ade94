-- Number of group assignments per ticket.
SELECT source_relation, ticket_id, count(value) AS group_stations_count
FROM ticket_field_history
WHERE field_name = 'group_id'
GROUP BY source_relation, ticket_id
