-- The timetable that applies on the row's date.
CASE isodow(TRY_CAST(date AS DATE)) WHEN 6 THEN 'SAT' WHEN 7 THEN 'SUN' ELSE 'WD' END
