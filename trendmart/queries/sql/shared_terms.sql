-- The terms that several statements use.
WITH staged AS (
    SELECT *,
        CASE WHEN regexp_full_match(trending_date, '\d\d\.\d\d\.\d\d')
            THEN try_strptime('20' || trending_date, '%Y.%d.%m')::DATE END AS day,
        CASE WHEN regexp_full_match(publish_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z')
            THEN TRY_CAST(rtrim(publish_time, 'Z') AS TIMESTAMP) END AS published,
        row_number() OVER (ORDER BY run_date, country_code, row_id) AS arrival
    FROM staged_rows
),
videos_before AS (
    SELECT * REPLACE (make_timestamp(epoch_us(publish_time)) AS publish_time) FROM stored_videos
),
channels_after AS (
    SELECT channel_title, channel_id,
        make_timestamp(epoch_us(channel_update_timestamp)) AS channel_update_timestamp, false AS is_new
    FROM stored_channels
    UNION ALL
    SELECT channel_title,
        (SELECT coalesce(max(channel_id), 0) FROM stored_channels) + row_number() OVER (ORDER BY channel_title),
        TIMESTAMP '2024-05-03 00:00:00', true
    FROM (SELECT channel_title FROM staged_rows EXCEPT SELECT channel_title FROM stored_channels)
    WHERE channel_title IS NOT NULL
),
categories_after AS (
    SELECT category_id, category_name, false AS is_new FROM stored_categories
    UNION ALL
    SELECT category_id, arg_min(category_name, arrival), true
    FROM staged ANTI JOIN stored_categories USING (category_id)
    WHERE category_id IS NOT NULL AND category_name IS NOT NULL
    GROUP BY category_id
),
new_video_rows AS (
    SELECT * FROM staged SEMI JOIN categories_after USING (category_id) ANTI JOIN stored_videos USING (video_id)
    WHERE video_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY arrival) = 1
),
videos_after AS (
    SELECT *, false AS is_new FROM videos_before
    UNION ALL
    SELECT (SELECT coalesce(max(video_sk), 0) FROM stored_videos) + row_number() OVER (ORDER BY video_id),
        video_id, title, published, tags, thumbnail_link, description,
        comments_disabled, ratings_disabled, video_error_or_removed, channel_id, category_id, true
    FROM new_video_rows LEFT JOIN channels_after USING (channel_title)
),
measured AS (
    SELECT * FROM staged WHERE video_id IS NOT NULL AND day IS NOT NULL AND views IS NOT NULL
),
winners AS (
    SELECT * FROM measured QUALIFY row_number() OVER (PARTITION BY video_id, day ORDER BY arrival) = 1
),
facts_after AS (
    SELECT *, false AS is_new FROM stored_views
    UNION ALL
    SELECT v.video_sk, day, views, likes, dislikes, comment_count, country_code, true
    FROM winners JOIN videos_after v USING (video_id)
    WHERE NOT EXISTS (FROM stored_views f WHERE f.video_sk = v.video_sk AND f.trending_date = day)
),
channel_facts AS (
    SELECT f.*, channel_id FROM stored_views f JOIN stored_videos USING (video_sk) WHERE channel_id IS NOT NULL
),
video_tags AS (
    SELECT DISTINCT video_sk, category_id, lower(trim(piece, ' "')) AS tag
    FROM (SELECT video_sk, category_id, unnest(string_split(tags, '|')) AS piece FROM stored_videos)
    WHERE lower(trim(piece, ' "')) NOT IN ('', '[none]')
)
