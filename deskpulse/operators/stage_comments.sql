-- Staged comments: renamed columns, bodies untouched, nothing dropped.
SELECT source_relation, id AS comment_id, ticket_id, user_id, created AT TIME ZONE 'UTC' AS created_at, body,
       public AS is_public, facebook_comment AS is_facebook_comment, tweet AS is_tweet,
       voice_comment AS is_voice_comment, coalesce(is_deleted, false) AS is_deleted
FROM ticket_comment
