-- The first bus's distance and speed since the previous poll.
WITH moves AS (
    SELECT *, prev.places[1 + shift] AS origin FROM (${scored_snapshots})
    WHERE elapsed > 0 AND elapsed <= 5
)
SELECT *,
    2 * 6371 * asin(sqrt(least(1, pow(sin(radians(place1.lat - origin.lat) / 2), 2)
        + cos(radians(place1.lat)) * cos(radians(origin.lat))
          * pow(sin(radians(place1.lon - origin.lon) / 2), 2)))) AS distance_km,
    distance_km * 3600 / date_diff('second', prev.fetched_at, fetched_at) AS speed_kmh
FROM moves
WHERE place1 IS NOT NULL AND origin IS NOT NULL
