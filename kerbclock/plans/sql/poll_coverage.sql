-- By brute force: all 720 slots of every stop and date.
WITH polled AS (
    SELECT DISTINCT bus_stop_code, date, (hour(fetched_at) * 60 + minute(fetched_at)) // 2 AS slot,
           true AS is_polled
    FROM (${typed_arrivals})
), days AS (
    SELECT bus_stop_code, unnest((SELECT list(DISTINCT date) FROM polled)) AS date
    FROM (SELECT DISTINCT bus_stop_code FROM polled)
), slots AS (
    SELECT *, coalesce(2 * slot BETWEEN opens AND closes, false) AS is_due
    FROM (SELECT *, unnest(range(720)) AS slot FROM days)
    LEFT JOIN (${stop_hours}) ON stop = bus_stop_code AND day_type = ${day_type}
)
SELECT bus_stop_code, date, count(*) FILTER (is_due) AS due_slots,
    count(*) FILTER (is_due AND is_polled) AS covered_slots,
    count(*) FILTER (NOT is_due AND is_polled) AS extra_slots,
    100 * covered_slots / nullif(due_slots, 0) AS pct_covered
FROM slots LEFT JOIN polled USING (bus_stop_code, date, slot)
GROUP BY bus_stop_code, date
