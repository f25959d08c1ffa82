-- The dates on which models are scored, and from which they may not learn.
SELECT DISTINCT date FROM (${dedup_arrivals}) ORDER BY date DESC LIMIT 3
