SELECT video_id, video_sk, title, publish_time, tags, thumbnail_link, description, comments_disabled,
    ratings_disabled, video_error_or_removed, channel_id, channel_title, category_id, v.is_new
FROM videos_after v LEFT JOIN channels_after USING (channel_id)
WHERE video_id IS NOT NULL
