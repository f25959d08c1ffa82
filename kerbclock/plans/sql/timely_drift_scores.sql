WITH timely AS (${timely_arrivals})
SELECT * FROM (WITH arrivals AS (FROM timely) SELECT * FROM (${eta_drift_scores}))
