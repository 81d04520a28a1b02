SELECT channel_id, date_trunc('month', trending_date)::DATE AS month_start, count(*) AS facts,
    count(*) FILTER (is_new) AS new_facts, count(DISTINCT video_sk) AS videos, max(views) AS max_views
FROM facts_after JOIN stored_videos USING (video_sk)
WHERE channel_id IS NOT NULL
GROUP BY channel_id, month_start
