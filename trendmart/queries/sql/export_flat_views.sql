SELECT video_sk, trending_date, views, likes, dislikes, comment_count, country_code, video_id, title,
    publish_time, category_id, channel_title, category_name, day_of_week, month, quarter, year
FROM stored_views
    LEFT JOIN videos_before USING (video_sk)
    LEFT JOIN stored_channels USING (channel_id)
    LEFT JOIN stored_categories USING (category_id)
    LEFT JOIN stored_dates USING (trending_date)
