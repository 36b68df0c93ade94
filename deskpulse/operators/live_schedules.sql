-- Weekly shifts of live schedules, valid from 1970 to a week after 2024-04-01.
SELECT source_relation, CAST(id AS VARCHAR) AS schedule_id, name AS schedule_name, time_zone, start_time, end_time,
       TIMESTAMP '1970-01-01 00:00:00' AS valid_from, TIMESTAMP '2024-04-08 00:00:00' AS valid_until
FROM schedule
WHERE is_deleted IS NOT TRUE
