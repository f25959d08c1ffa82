-- Every readable estimate, with the number of its bus within the stretch.
WITH counted AS (
    SELECT *, sum(departed) OVER (PARTITION BY bus_stop_code, date, service_no, operator, stretch_no
                                  ORDER BY poll_no) AS gone
    FROM (${stretches})
), buses AS (
    SELECT bus_stop_code, date, service_no, operator, stretch_no, poll_no, fetch_timestamp, gone,
           unnest([1, 2, 3]) AS bus_rank, unnest([eta1, eta2, eta3]) AS eta,
           unnest([due1, due2, due3]) AS due
    FROM counted
)
SELECT *, (bus_rank + gone)::INT AS bus_no FROM buses WHERE due IS NOT NULL
