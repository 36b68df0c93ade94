-- Attributes of the user behind each change, with automation labels where there is none.
SELECT c.source_relation, c.ticket_id, c.field_name, c.updated AT TIME ZONE 'UTC' AS updated, c.user_id,
       CASE WHEN u.id IS NULL THEN 'automation_name' ELSE u.name END AS updater_name,
       CASE WHEN u.id IS NULL THEN 'automation_role' ELSE u.role END AS updater_role,
       CASE WHEN u.id IS NULL THEN 'automation_email' ELSE u.email END AS updater_email,
       CASE WHEN u.id IS NULL THEN 'automation_time_zone' ELSE u.time_zone END AS updater_time_zone,
       coalesce(o.id, -1) AS updater_organization_id,
       coalesce(u.active, true) AS updater_is_active
FROM ticket_field_history c
LEFT JOIN users u ON u.source_relation = c.source_relation AND u.id = c.user_id
LEFT JOIN organization o ON o.source_relation = c.source_relation AND o.id = u.organization_id
