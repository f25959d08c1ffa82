WITH pairs AS (
    SELECT *, unnest([0, 0, 0, 1, 1, 2]) AS gone, unnest([1, 2, 3, 1, 2, 1]) AS bus_rank
    FROM (${scored_snapshots})
    WHERE poll_no > 1
), errors AS (
    SELECT *, abs([eta1, eta2, eta3][bus_rank] - prev.etas[bus_rank + gone] + elapsed) AS miss
    FROM pairs
), costs AS (
    SELECT bus_stop_code, date, fetch_timestamp, source_file, service_no, operator, shift, gone,
           sum(100 * miss)::BIGINT / (100 * count(miss)) AS cost
    FROM errors
    GROUP BY ALL
)
SELECT bus_stop_code, date, fetch_timestamp, source_file, service_no, operator,
       shift AS rollover_shift_1, if(cost IS NULL, NULL, gone) AS best_shift, cost AS best_cost
FROM costs
QUALIFY row_number() OVER (PARTITION BY bus_stop_code, fetch_timestamp, source_file, service_no, operator
                           ORDER BY cost NULLS LAST, gone) = 1
