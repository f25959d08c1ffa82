WITH ruled AS (
    SELECT *, unnest(['1.0', '1.5', '2.0', '3.0', 'elapsed']) AS threshold_rule,
           unnest([1.0, 1.5, 2.0, 3.0, elapsed]) AS threshold
    FROM (${scored_snapshots})
), buses AS (
    SELECT *, if(prev.etas[1] <= threshold, 1, 0) AS gone,
           unnest([1, 2]) AS bus_rank, unnest([eta1, eta2]) AS eta
    FROM ruled
), compared AS (
    SELECT *, prev.etas[bus_rank + gone] - elapsed AS expected FROM buses
)
SELECT threshold_rule, operator, count(*) // 2 AS snapshot_rows, sum(gone)::BIGINT // 2 AS rollovers,
    round(sum(if(eta > expected, 100 * least(eta - expected, 10), 0))::BIGINT / count(*)) / 100
        AS avg_delay_minutes,
    round(10000 * count(*) FILTER (expected IS NULL OR abs(eta - expected) <= 2) / count(*)) / 100
        AS pct_on_time
FROM compared
GROUP BY threshold_rule, operator
