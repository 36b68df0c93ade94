-- User counts per account.
SELECT source_relation,
       count(*) FILTER (WHERE active) AS user_count,
       count(*) FILTER (WHERE active AND role IS DISTINCT FROM 'end-user') AS active_agent_count,
       count(*) FILTER (WHERE active = false) AS deleted_user_count,
       count(*) FILTER (WHERE active AND role = 'end-user') AS end_user_count,
       count(*) FILTER (WHERE suspended) AS suspended_user_count
FROM users
GROUP BY source_relation
