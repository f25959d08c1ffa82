-- Whether body is one JSON object. DuckDB would also take trailing commas, NaN and Infinity.
coalesce(json_valid(body) AND regexp_matches(body, '^\s*\{') AND NOT regexp_matches(
    regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf'), false)
