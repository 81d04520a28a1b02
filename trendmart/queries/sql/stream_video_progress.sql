SELECT video_id, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS days,
    count(DISTINCT country_code) AS countries, max(views) AS peak_views,
    list(title ORDER BY day, arrival)[-1] AS latest_title
FROM staged
WHERE video_id IS NOT NULL AND day <= run_date
GROUP BY video_id
