-- Staged tickets: renamed columns, soft-deleted rows kept, null delete flag read as false.
SELECT source_relation, id AS ticket_id,
       created_at AT TIME ZONE 'UTC' AS created_at, updated_at AT TIME ZONE 'UTC' AS updated_at,
       status, priority, type, subject, requester_id, submitter_id, assignee_id, group_id, organization_id,
       via_channel AS created_channel, coalesce(is_deleted, false) AS is_deleted
FROM ticket
