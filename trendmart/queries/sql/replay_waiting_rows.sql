WITH runs AS (
    SELECT DISTINCT run_date AS run FROM staged_rows
),
known_categories AS (
    SELECT run, category_id FROM runs JOIN staged_rows ON run_date <= run WHERE category_name IS NOT NULL
    UNION
    SELECT run, unnest((SELECT list(category_id) FROM stored_categories)) FROM runs
),
known_videos AS (
    SELECT video_id, min(run) AS released_on
    FROM staged_rows JOIN known_categories USING (category_id)
    WHERE run_date <= run
    GROUP BY video_id
)
SELECT row_id, video_id, run_date, released_on
FROM staged_rows ANTI JOIN stored_videos USING (video_id) LEFT JOIN known_videos USING (video_id)
WHERE video_id IS NOT NULL AND (released_on IS NULL OR released_on > run_date)
