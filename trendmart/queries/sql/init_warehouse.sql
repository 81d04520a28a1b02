WITH declared AS (
    SELECT 'dim_channel' AS table_name, (SELECT count(*) FROM stored_channels) AS rows_before,
        ['channel_id bigint', 'channel_title string', 'channel_update_timestamp timestamp'] AS fields
    UNION ALL
    SELECT 'dim_category', (SELECT count(*) FROM stored_categories), ['category_id bigint', 'category_name string']
    UNION ALL
    SELECT 'dim_video', (SELECT count(*) FROM stored_videos),
        ['video_sk bigint', 'video_id string', 'title string', 'publish_time timestamp', 'tags string',
         'thumbnail_link string', 'description string', 'comments_disabled boolean', 'ratings_disabled boolean',
         'video_error_or_removed boolean', 'channel_id bigint', 'category_id bigint']
    UNION ALL
    SELECT 'dim_time', (SELECT count(*) FROM stored_dates),
        ['trending_date date', 'day_of_week string', 'month string', 'quarter string', 'year int']
    UNION ALL
    SELECT 'fact_views', (SELECT count(*) FROM stored_views),
        ['video_sk bigint', 'trending_date date', 'views bigint', 'likes bigint', 'dislikes bigint',
         'comment_count bigint', 'country_code string']
)
SELECT table_name, split_part(field, ' ', 1) AS column_name, list_position(fields, field)::INT AS column_no,
    split_part(field, ' ', 2) AS data_type, rows_before, 0::BIGINT AS rows_after
FROM (SELECT *, unnest(fields) AS field FROM declared)
