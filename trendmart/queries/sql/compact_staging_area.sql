SELECT row_id, run_date, country_code, video_id, trending_date, views,
    count(*) OVER same AS copies, max(run_date) OVER same AS last_run_date
FROM staged
WINDOW same AS (
    PARTITION BY country_code, video_id, trending_date, title, channel_title, category_id, publish_time, tags,
        views, likes, dislikes, comment_count, thumbnail_link, comments_disabled, ratings_disabled,
        video_error_or_removed, description, category_name
)
QUALIFY arrival = min(arrival) OVER same
