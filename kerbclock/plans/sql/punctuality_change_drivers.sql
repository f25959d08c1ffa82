WITH services AS (
    SELECT date::DATE AS day, service_no, operator, count(*) AS snapshots,
        snapshots / sum(snapshots) OVER (PARTITION BY day) AS share,
        50 * avg(on_time1 + on_time2) AS rate
    FROM (${scored_snapshots})
    GROUP BY day, service_no, operator
), network AS (
    SELECT day, sum(share * rate) AS rate FROM services GROUP BY day
), pairs AS (
    SELECT coalesce(now.day, before.day + 1) AS day,
        coalesce(now.service_no, before.service_no) AS service_no,
        coalesce(now.operator, before.operator) AS operator,
        coalesce(now.share, 0) AS snapshot_share, coalesce(before.share, 0) AS prev_snapshot_share,
        now.rate AS pct_on_time, before.rate AS prev_pct_on_time
    FROM services AS now FULL JOIN services AS before ON now.day = before.day + 1
        AND now.service_no IS NOT DISTINCT FROM before.service_no
        AND now.operator IS NOT DISTINCT FROM before.operator
)
SELECT strftime(pairs.day, '%Y-%m-%d') AS date, pairs.* EXCLUDE (day),
    coalesce((pct_on_time - prev_pct_on_time) * (snapshot_share + prev_snapshot_share) / 2, 0)
        AS rate_effect,
    (snapshot_share - prev_snapshot_share)
        * (list_avg([pct_on_time, prev_pct_on_time]) - (now.rate + before.rate) / 2) AS mix_effect
FROM pairs
JOIN network AS now ON now.day = pairs.day
JOIN network AS before ON before.day = pairs.day - 1
