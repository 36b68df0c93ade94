-- Agent groups that are not soft-deleted.
SELECT source_relation, id AS group_id, name AS group_name
FROM agent_group
WHERE is_deleted IS NOT TRUE
