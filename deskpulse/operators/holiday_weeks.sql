-- Live holidays split into their parts within each Sunday-to-Saturday week.
WITH h AS (
    SELECT *, CAST(start_date - CAST(dayofweek(start_date) AS INTEGER) AS DATE) AS first_sunday
    FROM schedule_holiday
    WHERE is_deleted IS NOT TRUE AND end_date >= start_date
)
SELECT source_relation, id AS holiday_id, schedule_id, name AS holiday_name,
       CAST(w AS DATE) AS holiday_week_start,
       greatest(start_date, CAST(w AS DATE)) AS holiday_valid_from,
       least(end_date, CAST(w AS DATE) + 6) AS holiday_valid_until
FROM h, generate_series(CAST(first_sunday AS TIMESTAMP), CAST(end_date AS TIMESTAMP), INTERVAL 7 DAY) AS g(w)
