SELECT 'pk_channel' AS rule, count(channel_id) AS checked,
    count(channel_id) - count(DISTINCT channel_id) AS violations
FROM stored_channels
UNION ALL
SELECT 'uq_channel', count(channel_title), count(channel_title) - count(DISTINCT channel_title) FROM stored_channels
UNION ALL
SELECT 'pk_category', count(category_id), count(category_id) - count(DISTINCT category_id) FROM stored_categories
UNION ALL
SELECT 'pk_video', count(video_sk), count(video_sk) - count(DISTINCT video_sk) FROM stored_videos
UNION ALL
SELECT 'uq_video', count(video_id), count(video_id) - count(DISTINCT video_id) FROM stored_videos
UNION ALL
SELECT 'pk_time', count(trending_date), count(trending_date) - count(DISTINCT trending_date) FROM stored_dates
UNION ALL
SELECT 'pk_fact', count(*), count(*) - count(DISTINCT (video_sk, trending_date)) FROM stored_views
UNION ALL
SELECT 'fk_channel', count(c.channel_id), count(c.channel_id) - count(p.channel_id)
FROM stored_videos c LEFT JOIN stored_channels p ON p.channel_id = c.channel_id
UNION ALL
SELECT 'fk_category', count(c.category_id), count(c.category_id) - count(p.category_id)
FROM stored_videos c LEFT JOIN stored_categories p ON p.category_id = c.category_id
UNION ALL
SELECT 'fk_video', count(c.video_sk), count(c.video_sk) - count(p.video_sk)
FROM stored_views c LEFT JOIN stored_videos p ON p.video_sk = c.video_sk
UNION ALL
SELECT 'fk_time', count(c.trending_date), count(c.trending_date) - count(p.trending_date)
FROM stored_views c LEFT JOIN stored_dates p ON p.trending_date = c.trending_date
UNION ALL
SELECT 'staged_channel', count(c.channel_title), count(c.channel_title) - count(p.channel_title)
FROM staged c LEFT JOIN stored_channels p ON p.channel_title = c.channel_title
UNION ALL
SELECT 'staged_category', count(c.category_id), count(c.category_id) - count(p.category_id)
FROM staged c LEFT JOIN stored_categories p ON p.category_id = c.category_id
UNION ALL
SELECT 'staged_video', count(c.video_id), count(c.video_id) - count(p.video_id)
FROM staged c LEFT JOIN stored_videos p ON p.video_id = c.video_id
UNION ALL
SELECT 'staged_time', count(c.day), count(c.day) - count(p.trending_date)
FROM staged c LEFT JOIN stored_dates p ON p.trending_date = c.day
