SELECT strftime(publish_time, '%a') AS day_of_week, hour(publish_time)::INT AS hour_of_day, count(*) AS videos,
    avg(days) AS mean_days, median(peak)::DOUBLE AS median_peak_views
FROM (SELECT video_sk, count(*) AS days, max(views) AS peak FROM stored_views GROUP BY video_sk)
    JOIN videos_before USING (video_sk)
WHERE publish_time IS NOT NULL
GROUP BY day_of_week, hour_of_day
