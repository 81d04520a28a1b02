WITH latest AS (
    SELECT *, ratings_disabled IS NOT TRUE AS rated, comments_disabled IS NOT TRUE AS discussed
    FROM stored_views JOIN stored_videos USING (video_sk)
    QUALIFY trending_date = max(trending_date) OVER (PARTITION BY video_sk)
)
SELECT category_id, count(*) AS videos,
    sum(likes) FILTER (rated) / sum(views) FILTER (rated AND likes IS NOT NULL) AS like_rate,
    sum(dislikes) FILTER (rated) / sum(views) FILTER (rated AND dislikes IS NOT NULL) AS dislike_rate,
    sum(comment_count) FILTER (discussed) / sum(views) FILTER (discussed AND comment_count IS NOT NULL)
        AS comment_rate
FROM latest
WHERE views > 0
GROUP BY category_id
