SELECT video_id, trending_date, country_code, views, likes, dislikes, comment_count, arrival > 0 AS is_new
FROM (
    SELECT video_id, trending_date, country_code, views, likes, dislikes, comment_count, 0 AS arrival
    FROM stored_views JOIN stored_videos USING (video_sk)
    WHERE video_id IS NOT NULL
    UNION ALL
    SELECT video_id, day, country_code, views, likes, dislikes, comment_count, arrival
    FROM measured SEMI JOIN videos_after USING (video_id)
)
QUALIFY row_number() OVER (PARTITION BY video_id, trending_date, country_code ORDER BY arrival) = 1
