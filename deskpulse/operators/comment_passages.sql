-- Token estimate of each live comment, at four characters per token and at most 5000 tokens.
SELECT c.source_relation, c.ticket_id, c.id AS comment_id, c.created AT TIME ZONE 'UTC' AS created_at,
       CAST(length(coalesce(c.body, '')) AS BIGINT) AS body_length,
       least(length(coalesce(c.body, '')) / 4.0, 5000.0) AS comment_tokens,
       length(coalesce(c.body, '')) > 20000 AS is_truncated
FROM ticket_comment c
LEFT JOIN users u ON u.source_relation = c.source_relation AND u.id = c.user_id
WHERE c.is_deleted IS NOT TRUE AND u.is_deleted IS NOT TRUE
