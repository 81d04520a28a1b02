WITH revisions AS (
    SELECT video_sk, day AS trending_date, country_code, [views, likes, dislikes, comment_count] AS revised
    FROM measured JOIN stored_videos USING (video_id)
    QUALIFY row_number() OVER (PARTITION BY video_sk, day, country_code ORDER BY arrival DESC) = 1
),
restated AS (
    SELECT *, [views, likes, dislikes, comment_count] AS earlier, coalesce(revised, earlier) AS counts
    FROM stored_views LEFT JOIN revisions USING (video_sk, trending_date, country_code)
)
SELECT video_sk, trending_date, counts[1] AS views, counts[2] AS likes, counts[3] AS dislikes,
    counts[4] AS comment_count, country_code, earlier[1] AS views_before, counts IS DISTINCT FROM earlier AS restated
FROM restated
