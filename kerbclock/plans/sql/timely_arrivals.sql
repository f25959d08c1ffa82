-- The records that landed within half an hour of their poll.
SELECT * EXCLUDE (fetched_at) FROM (${timed_arrivals})
WHERE landed_at <= fetched_at + INTERVAL 30 MINUTE
