-- The surviving records with every derived value; minutes are exact decimals.
WITH parts AS (
    SELECT *, regexp_extract(estimated_arrival_str,
        '^(\d{4}-\d\d-\d\d)[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.\d{1,9})?(Z|[+-]\d\d:[0-5]\d)?$',
        ['day', 'clock', 'zone']) AS written
    FROM (${dedup_arrivals})
), zoned AS (
    SELECT *, CASE written.zone WHEN '' THEN 480 WHEN 'Z' THEN 0
        ELSE if(written.zone[1] = '-', -1, 1) * (written.zone[2:3]::INT * 60 + written.zone[5:6]::INT)
        END AS zone_minutes
    FROM parts
), timed AS (
    SELECT * EXCLUDE (written, zone_minutes),
        TRY_CAST(fetch_timestamp AS TIMESTAMP) AS fetched_at,
        CASE WHEN abs(zone_minutes) <= 1080 AND written.day >= '0001'
            THEN TRY_CAST(written.day || ' ' || written.clock AS TIMESTAMP)
                 + to_minutes(480 - zone_minutes) END AS estimated_arrival_ts,
        TRY_CAST(regexp_extract(latitude, '^-?\d+(\.\d+)?$') AS DECIMAL(30, 20)) AS lat,
        TRY_CAST(regexp_extract(longitude, '^-?\d+(\.\d+)?$') AS DECIMAL(30, 20)) AS lon
    FROM zoned
)
SELECT * EXCLUDE (lat, lon),
    (date_diff('second', fetched_at, estimated_arrival_ts) / 60)::DECIMAL(18, 2) AS eta,
    CASE load WHEN 'SEA' THEN 'light' WHEN 'SDA' THEN 'medium' WHEN 'LSD' THEN 'heavy'
        ELSE 'unknown' END AS load_category,
    CASE WHEN abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
        THEN {'lat': lat, 'lon': lon} END AS place
FROM timed
