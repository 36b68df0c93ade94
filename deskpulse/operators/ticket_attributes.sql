-- Tags joined into one string and the incident flag per ticket.
WITH tags AS (
    SELECT source_relation, ticket_id, string_agg(tag, ', ' ORDER BY tag) AS ticket_tags
    FROM ticket_tag
    GROUP BY source_relation, ticket_id
)
SELECT t.source_relation, t.id AS ticket_id, g.ticket_tags, coalesce(lower(t.type) = 'incident', false) AS is_incident
FROM ticket t
LEFT JOIN tags g ON g.source_relation = t.source_relation AND g.ticket_id = t.id
