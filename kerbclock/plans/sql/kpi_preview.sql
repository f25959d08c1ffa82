SELECT * REPLACE (row_no::INT AS row_no) FROM (${numbered_kpis}) WHERE row_no <= 20
