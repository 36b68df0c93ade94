-- Public comments written by agents or admins.
SELECT c.source_relation, c.ticket_id, c.id AS comment_id, c.created AT TIME ZONE 'UTC' AS reply_at, u.role
FROM ticket_comment c
JOIN users u ON u.source_relation = c.source_relation AND u.id = c.user_id
WHERE c.public AND u.role IN ('agent', 'admin')
