-- The stop hours on each date of the default reporting period.
WITH days AS (
    SELECT midnight, strftime(midnight, '%Y-%m-%d') AS date
    FROM generate_series(TIMESTAMP '2026-03-23', TIMESTAMP '2026-04-05', INTERVAL 1 DAY) AS t(midnight)
)
SELECT * FROM days JOIN (${stop_hours}) ON day_type = ${day_type}
