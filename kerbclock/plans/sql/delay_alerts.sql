WITH timely AS (${timely_arrivals}),
scored AS (WITH arrivals AS (FROM timely) SELECT * FROM (${scored_snapshots})),
spells AS (
    SELECT *, sum(if(delay1 > 2 AND elapsed <= 5, 0, 1)) OVER (${series_order}) AS spell_no
    FROM scored
)
SELECT bus_stop_code, date, fetch_timestamp, source_file, service_no, operator,
       min(fetch_timestamp) OVER spell AS first_fetch, (sum(delay1) OVER spell)::DOUBLE AS delay_minutes
FROM spells
WHERE delay1 > 2
WINDOW spell AS (PARTITION BY bus_stop_code, date, service_no, operator, spell_no ORDER BY poll_no)
QUALIFY row_number() OVER spell = 2
