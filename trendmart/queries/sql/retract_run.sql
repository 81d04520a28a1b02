WITH stored AS (
    SELECT 'dim_channel' AS table_name, channel_id AS row_key, NULL::DATE AS trending_date FROM stored_channels
    UNION ALL SELECT 'dim_category', category_id, NULL FROM stored_categories
    UNION ALL SELECT 'dim_video', video_sk, NULL FROM stored_videos
    UNION ALL SELECT 'dim_time', NULL, trending_date FROM stored_dates
    UNION ALL SELECT 'fact_views', video_sk, trending_date FROM stored_views
),
entries AS (
    SELECT table_name, min(run_date) AS run_date,
        CASE table_name WHEN 'dim_channel' THEN channel_id WHEN 'dim_category' THEN category_id
            WHEN 'dim_time' THEN NULL ELSE video_sk END AS named_key,
        if(table_name IN ('dim_time', 'fact_views'), trending_date, NULL) AS named_day
    FROM load_journal GROUP BY ALL
),
dated AS (
    SELECT s.*, run_date, run_date IS NOT DISTINCT FROM DATE '2024-01-04' AS is_bad
    FROM stored s LEFT JOIN entries e ON e.table_name = s.table_name
        AND named_key IS NOT DISTINCT FROM row_key AND named_day IS NOT DISTINCT FROM trending_date
),
facts_left AS (
    FROM dated WHERE table_name = 'fact_views' AND NOT is_bad
),
videos_left AS (
    SELECT v.* FROM stored_videos v JOIN dated ON table_name = 'dim_video' AND row_key = video_sk
    WHERE NOT is_bad OR video_sk IN (SELECT row_key FROM facts_left)
)
SELECT table_name, row_key, trending_date, run_date, CASE
    WHEN NOT is_bad THEN 'untouched'
    WHEN table_name = 'dim_time' AND trending_date IN (SELECT trending_date FROM facts_left)
        OR table_name = 'dim_video' AND row_key IN (SELECT video_sk FROM videos_left)
        OR table_name = 'dim_channel' AND row_key IN (SELECT channel_id FROM videos_left)
        OR table_name = 'dim_category' AND row_key IN (SELECT category_id FROM videos_left) THEN 'still_needed'
    ELSE 'removed' END AS outcome
FROM dated
