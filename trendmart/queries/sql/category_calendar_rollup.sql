WITH graded AS (
    SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS grain
    FROM stored_views
        JOIN stored_videos USING (video_sk)
        JOIN stored_categories USING (category_id)
        JOIN stored_dates USING (trending_date)
),
per_video AS (
    SELECT grain, CASE WHEN grain != 'all' THEN year END AS year,
        CASE WHEN grain IN ('month', 'quarter') THEN quarter END AS quarter,
        CASE WHEN grain = 'month' THEN month END AS month,
        category_id, category_name, video_sk, count(*) AS facts, max(views) AS peak
    FROM graded
    GROUP BY 1, 2, 3, 4, 5, 6, 7
)
SELECT grain, year, quarter, month, category_id, category_name, sum(facts)::BIGINT AS facts, count(*) AS videos,
    sum(peak)::BIGINT AS peak_views_sum
FROM per_video
GROUP BY grain, year, quarter, month, GROUPING SETS ((category_id, category_name), ())
