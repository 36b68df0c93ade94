-- Latest satisfaction reason and comment, first and latest rating, rating changes and transitions.
WITH f AS (
    SELECT source_relation, ticket_id, field_name, value,
           row_number() OVER (PARTITION BY source_relation, ticket_id, field_name
                              ORDER BY updated DESC, value DESC NULLS LAST, user_id DESC NULLS LAST) AS rn_desc
    FROM ticket_field_history
    WHERE field_name IN ('satisfaction_score', 'satisfaction_comment', 'satisfaction_reason_code')
), scores AS (
    SELECT source_relation, ticket_id, value,
           row_number() OVER w AS rn,
           lag(value) OVER w AS previous_value
    FROM ticket_field_history
    WHERE field_name = 'satisfaction_score' AND value IS NOT NULL
    WINDOW w AS (PARTITION BY source_relation, ticket_id ORDER BY updated, value NULLS FIRST, user_id NULLS FIRST)
), rated AS (
    SELECT source_relation, ticket_id,
           arg_min(value, rn) FILTER (WHERE value <> 'offered') AS first_satisfaction_score,
           arg_max(value, rn) FILTER (WHERE value <> 'offered') AS latest_satisfaction_score,
           greatest(count(*) - 1, 0) AS count_satisfaction_scores,
           coalesce(bool_or(previous_value = 'good' AND value = 'bad'), false) AS is_good_to_bad_satisfaction_score,
           coalesce(bool_or(previous_value = 'bad' AND value = 'good'), false) AS is_bad_to_good_satisfaction_score
    FROM scores
    GROUP BY source_relation, ticket_id
), tickets AS (
    SELECT source_relation, ticket_id,
           max(value) FILTER (WHERE field_name = 'satisfaction_reason_code' AND rn_desc = 1) AS latest_satisfaction_reason,
           max(value) FILTER (WHERE field_name = 'satisfaction_comment' AND rn_desc = 1) AS latest_satisfaction_comment
    FROM f
    GROUP BY source_relation, ticket_id
)
SELECT t.source_relation, t.ticket_id, t.latest_satisfaction_reason, t.latest_satisfaction_comment,
       r.first_satisfaction_score, r.latest_satisfaction_score,
       CAST(coalesce(r.count_satisfaction_scores, 0) AS BIGINT) AS count_satisfaction_scores,
       coalesce(r.is_good_to_bad_satisfaction_score, false) AS is_good_to_bad_satisfaction_score,
       coalesce(r.is_bad_to_good_satisfaction_score, false) AS is_bad_to_good_satisfaction_score
FROM tickets t
LEFT JOIN rated r ON r.source_relation = t.source_relation AND r.ticket_id = t.ticket_id
