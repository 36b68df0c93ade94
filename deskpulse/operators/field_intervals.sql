-- Validity interval of every change: from the change to the next change of the same field.
SELECT source_relation, ticket_id, field_name, value, user_id,
       updated AT TIME ZONE 'UTC' AS valid_starting_at,
       lead(updated) OVER (PARTITION BY source_relation, ticket_id, field_name
                           ORDER BY updated, value NULLS FIRST, user_id NULLS FIRST) AT TIME ZONE 'UTC' AS valid_ending_at
FROM ticket_field_history
