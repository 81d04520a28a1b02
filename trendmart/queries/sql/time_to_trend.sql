WITH waits AS (
    SELECT category_id, min(trending_date) - publish_time::DATE AS wait
    FROM stored_views JOIN videos_before USING (video_sk)
    WHERE publish_time IS NOT NULL
    GROUP BY video_sk, category_id, publish_time
)
SELECT category_id, videos, listed_early, list_avg(ordered) AS mean_days,
    ordered[(videos + 1) // 2]::INT AS median_days, ordered[(9 * videos + 9) // 10]::INT AS p90_days
FROM (
    SELECT category_id, count(*) FILTER (wait >= 0) AS videos, count(*) FILTER (wait < 0) AS listed_early,
        list(wait ORDER BY wait) FILTER (wait >= 0) AS ordered
    FROM waits
    GROUP BY category_id
)
