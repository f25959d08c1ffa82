-- The records whose fetch time is real, with that time.
SELECT *, TRY_CAST(fetch_timestamp AS TIMESTAMP) AS fetched_at
FROM arrivals
WHERE strftime(TRY_CAST(fetch_timestamp AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = fetch_timestamp
  AND length(fetch_timestamp) = 19 AND fetch_timestamp >= '0001'
