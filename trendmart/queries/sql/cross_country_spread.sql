WITH arrivals AS (
    SELECT video_id, country_code, min(day) AS day
    FROM staged
    WHERE length(video_id) = 11 AND day <= run_date
    GROUP BY video_id, country_code
),
origins AS (
    SELECT video_id, country_code AS origin, day AS first_day, count(*) OVER (PARTITION BY country_code) AS total
    FROM (FROM arrivals QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY day, country_code) = 1)
)
SELECT origin, country_code AS follower, count(*) AS videos, count(*) / total AS share,
    avg(day - first_day) AS mean_delay_days, max(day - first_day)::INT AS max_delay_days
FROM arrivals JOIN origins USING (video_id)
WHERE country_code != origin
GROUP BY origin, follower, total
