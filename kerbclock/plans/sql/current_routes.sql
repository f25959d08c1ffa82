SELECT * FROM (${pulled_routes})
SEMI JOIN (
    SELECT district, max(pulled_at) AS pulled_at FROM (${page_walks}) WHERE is_complete GROUP BY ALL
) USING (district, pulled_at)
