WITH delivered AS (
    SELECT video_id, day AS trending_date, [views, likes, dislikes, comment_count] AS a FROM winners
),
kept AS (
    SELECT video_id, trending_date, [views, likes, dislikes, comment_count] AS b
    FROM stored_views JOIN stored_videos USING (video_sk)
    WHERE video_id IS NOT NULL
)
SELECT trending_date,
    count(*) FILTER (a IS NOT DISTINCT FROM b) AS same,
    count(*) FILTER (a IS NOT NULL AND b IS NOT NULL AND a IS DISTINCT FROM b) AS different,
    count(*) FILTER (b IS NULL) AS only_staged,
    count(*) FILTER (a IS NULL) AS only_stored,
    coalesce(sum(a[1] - b[1]), 0)::BIGINT AS views_difference
FROM delivered FULL JOIN kept USING (video_id, trending_date)
GROUP BY trending_date
