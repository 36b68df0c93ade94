-- Tickets with the external id as is and the recipient renamed and lower-cased.
SELECT source_relation, id AS ticket_id, external_id, lower(recipient) AS recipient_address
FROM ticket
