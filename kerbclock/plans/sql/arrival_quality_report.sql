WITH verdicts AS (
    SELECT date,
        unnest(['no_service', 'no_operator', 'bad_estimate', 'past_estimate', 'far_estimate',
                'unknown_load', 'tracked_without_position']) AS check_name,
        unnest([coalesce(service_no, '') = '', coalesce(operator, '') = '', eta IS NULL, eta < -2,
                eta > 120, load_category = 'unknown', monitored = 1 AND place IS NULL]) AS fails
    FROM (${typed_arrivals})
)
SELECT date, check_name, count(*) AS checked, count(*) FILTER (fails) AS failed,
       100 * failed <= checked AS passed
FROM verdicts
GROUP BY date, check_name
