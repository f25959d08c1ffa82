-- Matches and scores the rows of a relation named snapshots.
WITH paired AS (
    SELECT *,
        row_number() OVER series AS poll_no,
        lag({'fetch_timestamp': fetch_timestamp, 'fetched_at': fetched_at, 'due1': due1,
             'load1': load1, 'etas': [eta1, eta2, eta3], 'places': [place1, place2]})
            OVER series AS prev
    FROM snapshots
    WINDOW series AS (${series_order})
), shifted AS (
    SELECT *,
        (date_diff('second', prev.fetched_at, fetched_at) / 60)::DECIMAL(18, 2) AS elapsed,
        coalesce(prev.etas[1] <= 2, false)::INT AS shift
    FROM paired
), matched AS (
    SELECT *, prev.etas[1 + shift] - elapsed AS expected1, prev.etas[2 + shift] - elapsed AS expected2
    FROM shifted
), drifted AS (
    SELECT *, eta1 - expected1 AS drift1, eta2 - expected2 AS drift2 FROM matched
)
SELECT *,
    sign(drift1) * least(abs(drift1), 10) AS capped1,
    sign(drift2) * least(abs(drift2), 10) AS capped2,
    if(drift1 > 0, least(drift1, 10), 0) AS delay1,
    if(drift2 > 0, least(drift2, 10), 0) AS delay2,
    if(expected1 IS NULL OR drift1 BETWEEN -2 AND 2, 1, 0) AS on_time1,
    if(expected2 IS NULL OR drift2 BETWEEN -2 AND 2, 1, 0) AS on_time2
FROM drifted
