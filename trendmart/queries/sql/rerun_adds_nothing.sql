WITH sizes(table_name, rows_before, rows_after) AS (
    SELECT 'dim_channel', (SELECT count(*) FROM stored_channels), count(*) FROM channels_after
    UNION ALL
    SELECT 'dim_category', (SELECT count(*) FROM stored_categories), count(*) FROM categories_after
    UNION ALL
    SELECT 'dim_video', (SELECT count(*) FROM stored_videos), count(*) FROM videos_after
    UNION ALL
    SELECT 'dim_time', (SELECT count(*) FROM stored_dates), count(day)
    FROM (SELECT day FROM staged UNION SELECT trending_date FROM stored_dates)
    UNION ALL
    SELECT 'fact_views', (SELECT count(*) FROM stored_views), count(*) FROM facts_after
)
SELECT table_name, rows_before, rows_after - rows_before AS added_first, 0::BIGINT AS added_second,
    0::BIGINT AS changed_second, rows_after
FROM sizes
