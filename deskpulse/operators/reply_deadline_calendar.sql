-- Deadlines of calendar-hours reply SLAs: applied time plus target minutes.
WITH ch AS (
    SELECT *,
           row_number() OVER (PARTITION BY source_relation, ticket_id, field_name
                              ORDER BY updated DESC, value DESC NULLS LAST, user_id DESC NULLS LAST) AS rn_desc
    FROM ticket_field_history
    WHERE field_name IN ('first_reply_time', 'next_reply_time', 'agent_work_time', 'requester_wait_time')
      AND value IS NOT NULL
), ev AS (
    SELECT ch.source_relation, ch.ticket_id, ch.field_name AS metric, ch.updated, ch.value, t.priority,
           CASE WHEN ch.field_name = 'first_reply_time' THEN t.created_at ELSE ch.updated END AS applied
    FROM ch
    JOIN ticket t ON t.source_relation = ch.source_relation AND t.id = ch.ticket_id
    WHERE ch.field_name <> 'first_reply_time' OR ch.rn_desc = 1
), policies AS (
    SELECT source_relation, ticket_id, updated, value, user_id FROM ticket_field_history WHERE field_name = 'sla_policy'
), priorities AS (
    SELECT source_relation, ticket_id, updated, value, user_id FROM ticket_field_history WHERE field_name = 'priority'
), sla_events AS (
    SELECT ev.source_relation, ev.ticket_id, ev.metric, ev.applied,
           TRY_CAST(TRY_CAST(CASE WHEN json_valid(ev.value) THEN json_extract_string(ev.value, '$.minutes') END AS DOUBLE) AS BIGINT) AS target,
           CASE lower(CASE WHEN json_valid(ev.value) THEN json_extract_string(ev.value, '$.in_business_hours') END)
               WHEN 'true' THEN true WHEN 'false' THEN false END AS in_business_hours,
           (SELECT p.value FROM policies p
            WHERE p.source_relation = ev.source_relation AND p.ticket_id = ev.ticket_id
              AND date_trunc('second', p.updated) <= date_trunc('second', ev.updated)
            ORDER BY p.updated DESC, p.value DESC NULLS LAST, p.user_id DESC NULLS LAST LIMIT 1) AS sla_policy_name,
           CASE WHEN EXISTS (SELECT 1 FROM priorities q
                             WHERE q.source_relation = ev.source_relation AND q.ticket_id = ev.ticket_id
                               AND date_trunc('second', q.updated) <= date_trunc('second', ev.applied))
                THEN (SELECT q.value FROM priorities q
                      WHERE q.source_relation = ev.source_relation AND q.ticket_id = ev.ticket_id
                        AND date_trunc('second', q.updated) <= date_trunc('second', ev.applied)
                      ORDER BY q.updated DESC, q.value DESC NULLS LAST, q.user_id DESC NULLS LAST LIMIT 1)
                ELSE ev.priority END AS ticket_current_priority
    FROM ev
)
SELECT source_relation, ticket_id, metric, applied AT TIME ZONE 'UTC' AS sla_applied_at, target,
       (applied + to_minutes(target)) AT TIME ZONE 'UTC' AS sla_breach_at
FROM sla_events
WHERE metric IN ('first_reply_time', 'next_reply_time') AND in_business_hours = false AND target IS NOT NULL
