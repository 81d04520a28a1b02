WITH top AS (
    SELECT *, (row_number() OVER (PARTITION BY trending_date ORDER BY views DESC, video_sk))::INT AS place
    FROM stored_views
    QUALIFY place <= 10
)
SELECT trending_date, place, video_sk, views, country_code, video_id, title, channel_title, category_name
FROM top
    LEFT JOIN stored_videos USING (video_sk)
    LEFT JOIN stored_channels USING (channel_id)
    LEFT JOIN stored_categories USING (category_id)
