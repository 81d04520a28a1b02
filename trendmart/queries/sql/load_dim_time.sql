SELECT *, false AS is_new FROM stored_dates
UNION ALL
SELECT day, strftime(day, '%a'), month(day)::VARCHAR, quarter(day)::VARCHAR, year(day)::INT, true
FROM (SELECT day FROM staged WHERE day IS NOT NULL EXCEPT SELECT trending_date FROM stored_dates)
