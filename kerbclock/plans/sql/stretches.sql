-- Scored snapshots with their stretch of polling, and whether a bus has just left.
SELECT *, (1 + sum(if(elapsed > 5, 1, 0)) OVER (${series_order}))::INT AS stretch_no,
    if(elapsed <= 5 AND shift = 1 AND (eta1 IS NULL OR eta1 > prev.etas[1]), 1, 0) AS departed
FROM (${scored_snapshots})
