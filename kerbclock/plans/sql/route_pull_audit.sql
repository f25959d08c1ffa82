SELECT district, pulled_at, is_complete,
       if(is_complete, sum(len(routes)), NULL)::BIGINT AS route_rows,
       if(is_complete, NULL, max(skip_rows)) AS first_lacking_offset
FROM (${page_walks})
GROUP BY district, pulled_at, is_complete
