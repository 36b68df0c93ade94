-- Comment passages of live tickets packed in time order into chunks of about 5000 tokens.
WITH p AS (
    SELECT c.source_relation, c.ticket_id, c.id AS comment_id, c.created,
           least(length(coalesce(c.body, '')) / 4.0, 5000.0) AS tokens
    FROM ticket_comment c
    LEFT JOIN users u ON u.source_relation = c.source_relation AND u.id = c.user_id
    JOIN ticket t ON t.source_relation = c.source_relation AND t.id = c.ticket_id
    WHERE c.is_deleted IS NOT TRUE AND u.is_deleted IS NOT TRUE AND t.is_deleted IS NOT TRUE
), r AS (
    SELECT *, sum(tokens) OVER (PARTITION BY source_relation, ticket_id ORDER BY created, comment_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
    FROM p
)
SELECT source_relation, ticket_id, CAST(greatest(floor((running - 1) / 5000), 0) AS BIGINT) AS chunk_index,
       count(*) AS passage_count, sum(tokens) AS chunk_tokens
FROM r
GROUP BY ALL
