WITH covered AS (
    SELECT country_code, day, lead(day) OVER (PARTITION BY country_code ORDER BY day) AS next_day
    FROM (SELECT DISTINCT country_code, day FROM staged WHERE day <= run_date)
)
SELECT country_code, day + 1 AS gap_start, next_day - 1 AS gap_end, (next_day - day - 1)::INT AS missing_days
FROM covered
WHERE next_day - day > 1
