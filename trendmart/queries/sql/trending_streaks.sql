WITH steps AS (
    SELECT *, trending_date - lag(trending_date) OVER (PARTITION BY video_sk ORDER BY trending_date) - 1 AS missed
    FROM stored_views
),
numbered AS (
    SELECT *, count(*) FILTER (missed IS DISTINCT FROM 0) OVER (PARTITION BY video_sk ORDER BY trending_date) AS n
    FROM steps
)
SELECT video_sk, n::INT AS streak_no, min(trending_date) AS first_day, max(trending_date) AS last_day,
    count(*)::INT AS days, arg_max(views, trending_date) - arg_min(views, trending_date) AS views_gain,
    max(nullif(missed, 0))::INT AS days_away
FROM numbered
GROUP BY video_sk, n
