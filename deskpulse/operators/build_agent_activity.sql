-- What each agent did per day, over field changes, comments and live chats.
WITH acts AS (
  SELECT source_relation, user_id, ticket_id, updated AT TIME ZONE 'UTC' AS moment, 'change' AS kind, NULL::BIGINT AS chat_id,
         field_name = 'status' AND value = 'solved' AS solved
  FROM ticket_field_history
  UNION ALL
  SELECT source_relation, user_id, ticket_id, created AT TIME ZONE 'UTC',
         CASE WHEN public THEN 'public' WHEN NOT public THEN 'private' ELSE 'comment' END, NULL, false
  FROM ticket_comment
  UNION ALL
  SELECT source_relation, TRY_CAST(regexp_replace(actor_id, '^agent:', '') AS BIGINT), ticket_id, created_at AT TIME ZONE 'UTC', 'chat', chat_id, false
  FROM ticket_chat_event
  WHERE lower(type) = 'chatmessage' AND ticket_id IS NOT NULL
), agents AS (
  SELECT DISTINCT source_relation, id AS user_id, name FROM users WHERE role IN ('agent', 'admin')
)
SELECT source_relation, user_id, moment::DATE AS activity_date, any_value(name) AS agent_name,
       count(*) FILTER (kind = 'change') AS field_change_count, count(*) FILTER (solved) AS solved_count,
       count(*) FILTER (kind = 'public') AS public_comment_count, count(*) FILTER (kind = 'private') AS private_comment_count,
       count(*) FILTER (kind = 'chat') AS chat_message_count, count(DISTINCT chat_id) AS chat_count,
       count(DISTINCT ticket_id) AS ticket_count, min(moment) AS first_activity_at, max(moment) AS last_activity_at
FROM acts JOIN agents USING (source_relation, user_id)
GROUP BY source_relation, user_id, activity_date
