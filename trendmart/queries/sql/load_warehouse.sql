SELECT video_id, trending_date, video_sk, views, likes, dislikes, comment_count, country_code,
    category_id, channel_title, f.is_new
FROM facts_after f JOIN videos_after USING (video_sk) LEFT JOIN channels_after USING (channel_id)
WHERE video_id IS NOT NULL
