SELECT video_id, day AS trending_date, count(*) AS row_count, count(DISTINCT country_code) AS countries,
    count(DISTINCT (run_date, country_code)) AS files, min(views) AS min_views, max(views) AS max_views,
    arg_min(row_id, arrival) AS winner_row_id
FROM measured
GROUP BY video_id, day
HAVING count(*) > 1
