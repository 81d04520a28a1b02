WITH weekly AS (
    SELECT date_trunc('week', trending_date)::DATE AS week_start, tag, count(DISTINCT video_sk) AS videos
    FROM stored_views JOIN video_tags USING (video_sk)
    GROUP BY week_start, tag
),
gains AS (
    SELECT w.*, coalesce(p.videos, 0) AS videos_before, w.videos - videos_before AS gain
    FROM weekly w LEFT JOIN weekly p ON p.tag = w.tag AND p.week_start = w.week_start - 7
)
SELECT week_start, (row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, tag))::INT AS place, tag,
    videos, videos_before, gain
FROM gains
WHERE gain > 0 AND week_start > (SELECT min(trending_date) FROM stored_views)
QUALIFY place <= 10
