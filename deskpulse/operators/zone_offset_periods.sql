-- Periods of constant UTC offset per zone from 1970 to a year after 2024-04-01, alternating standard and daylight time.
WITH z AS (
    SELECT lower(time_zone) AS tz,
           (CASE WHEN standard_offset LIKE '-%' THEN -1 ELSE 1 END)
           * (60 * CAST(substr(standard_offset, 2, 2) AS INTEGER) + CAST(substr(standard_offset, 5, 2) AS INTEGER)) AS std
    FROM time_zone
), d AS (
    SELECT DISTINCT lower(time_zone) AS tz, daylight_start_utc AT TIME ZONE 'UTC' AS s,
           daylight_end_utc AT TIME ZONE 'UTC' AS e, daylight_offset
    FROM daylight_time
), dl AS (
    SELECT z.tz, d.s, d.e, z.std + 60 * d.daylight_offset AS off, z.std,
           lag(d.e) OVER (PARTITION BY z.tz ORDER BY d.s) AS previous_end,
           max(d.e) OVER (PARTITION BY z.tz) AS last_end
    FROM d JOIN z ON z.tz = d.tz
), periods AS (
    SELECT tz, s AS valid_from, e AS valid_until, off AS offset_minutes, true AS is_daylight FROM dl
    UNION ALL
    SELECT tz, coalesce(previous_end, TIMESTAMP '1970-01-01 00:00:00'), s, std, false FROM dl
    UNION ALL
    SELECT DISTINCT tz, last_end, TIMESTAMP '2025-04-01 00:00:00', std, false FROM dl
    UNION ALL
    SELECT tz, TIMESTAMP '1970-01-01 00:00:00', TIMESTAMP '2025-04-01 00:00:00', std, false FROM z
    WHERE tz NOT IN (SELECT tz FROM dl)
)
SELECT tz AS time_zone, valid_from, valid_until, CAST(offset_minutes AS INTEGER) AS offset_minutes, is_daylight
FROM periods
WHERE is_daylight OR valid_until > valid_from
