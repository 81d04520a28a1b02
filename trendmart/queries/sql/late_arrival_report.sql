SELECT run_date, country_code,
    count(*) FILTER (day IS NULL) AS undated,
    count(*) FILTER (day > run_date) AS ahead,
    count(*) FILTER (run_date - day BETWEEN 0 AND 7) AS on_time,
    count(*) FILTER (run_date - day > 7) AS late,
    max(run_date - day)::INT AS max_delay
FROM staged
GROUP BY run_date, country_code
