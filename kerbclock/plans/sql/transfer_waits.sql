-- By brute force: each arriving bus is paired with every bus of its poll.
WITH buses AS (${typed_arrivals})
SELECT own.bus_stop_code, own.fetch_timestamp, own.service_no, own.operator,
    first(other.service_no ORDER BY other.estimated_arrival_ts, other.service_no) AS to_service_no,
    min(date_diff('second', own.estimated_arrival_ts, other.estimated_arrival_ts)) AS wait_seconds,
    count(*) FILTER (other.estimated_arrival_ts <= own.estimated_arrival_ts + INTERVAL 600 SECOND)
        AS connections_10_minutes
FROM buses AS own
LEFT JOIN buses AS other ON other.bus_stop_code = own.bus_stop_code
    AND other.fetch_timestamp = own.fetch_timestamp AND other.service_no <> own.service_no
    AND other.estimated_arrival_ts >= own.estimated_arrival_ts
WHERE own.bus_rank = 1 AND own.service_no IS NOT NULL AND own.eta BETWEEN 0 AND 2
GROUP BY own.bus_stop_code, own.fetch_timestamp, own.service_no, own.operator
