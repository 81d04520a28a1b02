SELECT * FROM (
    SELECT 'channel' AS dimension, channel_title AS natural_key, channel_title AS label, is_new FROM channels_after
    UNION ALL
    SELECT 'category', category_id::VARCHAR, category_name, is_new FROM categories_after
    UNION ALL
    SELECT 'video', video_id, title, is_new FROM videos_after
    UNION ALL
    SELECT 'time', trending_date::VARCHAR, day_of_week, false FROM stored_dates
    UNION ALL
    SELECT 'time', day::VARCHAR, strftime(day, '%a'), true
    FROM (SELECT day FROM staged EXCEPT SELECT trending_date FROM stored_dates)
)
WHERE natural_key IS NOT NULL
