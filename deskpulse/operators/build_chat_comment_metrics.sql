-- Comment metrics per ticket over comments and chat messages; a chat counts once in each count.
WITH items AS (
    SELECT source_relation, ticket_id, NULL AS chat_id, id AS position, user_id, created, public AS is_public FROM ticket_comment
    UNION ALL
    SELECT source_relation, ticket_id, chat_id, chat_index, TRY_CAST(regexp_replace(actor_id, '^agent:', '') AS BIGINT), created_at, true
    FROM ticket_chat_event
    WHERE lower(type) = 'chatmessage' AND ticket_id IS NOT NULL
), labelled AS (
    SELECT i.*, CASE WHEN u.role IN ('end-user', 'not set') THEN 'external'
                     WHEN u.role IN ('agent', 'admin') THEN 'internal' ELSE 'unknown' END AS label
    FROM items i
    JOIN users u ON u.source_relation = i.source_relation AND u.id = i.user_id
), sequenced AS (
    -- A reply needs an earlier public item; private items are never replies.
    SELECT *, count(*) FILTER (WHERE is_public) OVER (
               PARTITION BY source_relation, ticket_id ORDER BY created, label, chat_id NULLS FIRST, position
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 AS follows
    FROM labelled
), counted AS (
    SELECT source_relation, ticket_id, coalesce(CAST(chat_id AS VARCHAR), 'comment ' || position) AS unit, label, is_public, follows, user_id, created
    FROM sequenced
), totals AS (
    SELECT source_relation, ticket_id,
           count(DISTINCT unit) FILTER (WHERE is_public AND label = 'internal') AS count_public_agent_comments,
           count(DISTINCT unit) FILTER (WHERE label = 'internal') AS count_agent_comments,
           count(DISTINCT unit) FILTER (WHERE label = 'external') AS count_end_user_comments,
           count(DISTINCT unit) FILTER (WHERE is_public) AS count_public_comments,
           count(DISTINCT unit) FILTER (WHERE is_public = false) AS count_internal_comments,
           count(DISTINCT unit) AS total_comments,
           count(DISTINCT unit) FILTER (WHERE is_public AND label = 'internal' AND follows) AS count_agent_replies,
           count(DISTINCT user_id) FILTER (WHERE label = 'internal') AS count_ticket_handoffs,
           max(created) AS last_comment_at
    FROM counted
    GROUP BY ALL
)
SELECT *, count_public_agent_comments = 1 AS is_one_touch_resolution, count_public_agent_comments = 2 AS is_two_touch_resolution
FROM totals
