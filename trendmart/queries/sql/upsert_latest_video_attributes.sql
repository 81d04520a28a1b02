WITH latest AS (
    SELECT * FROM staged SEMI JOIN stored_categories USING (category_id)
    WHERE video_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY arrival DESC) = 1
),
earlier AS (
    SELECT video_id, video_sk, title, tags, category_id, comments_disabled, ratings_disabled, video_error_or_removed
    FROM stored_videos WHERE video_id IS NOT NULL
),
merged AS (
    SELECT video_id, video_sk, coalesce(l.title, e.title), coalesce(l.tags, e.tags),
        coalesce(l.category_id, e.category_id), coalesce(l.comments_disabled, e.comments_disabled),
        coalesce(l.ratings_disabled, e.ratings_disabled),
        coalesce(l.video_error_or_removed, e.video_error_or_removed)
    FROM earlier e LEFT JOIN latest l USING (video_id)
)
SELECT *, 'unchanged' AS action FROM (FROM earlier INTERSECT FROM merged)
UNION ALL
SELECT *, 'updated' FROM (FROM merged EXCEPT FROM earlier)
UNION ALL
SELECT video_id, (SELECT coalesce(max(video_sk), 0) FROM stored_videos) + row_number() OVER (ORDER BY video_id),
    title, tags, category_id, comments_disabled, ratings_disabled, video_error_or_removed, 'inserted'
FROM latest ANTI JOIN earlier USING (video_id)
