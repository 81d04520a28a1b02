WITH lists AS (
    SELECT country_code, day, list(DISTINCT video_id) AS ids,
        coalesce(list(DISTINCT video_id) FILTER (debut < day), []) AS seen_before
    FROM (
        SELECT *, min(day) OVER (PARTITION BY country_code, video_id) AS debut
        FROM staged
        WHERE length(video_id) = 11 AND day <= run_date
    )
    GROUP BY country_code, day
)
SELECT t.country_code, t.day AS trending_date, len(t.ids) AS listed, len(list_intersect(t.ids, e.ids)) AS stayed,
    listed - stayed AS entered, len(e.ids) - stayed AS dropped, len(t.seen_before) - stayed AS comebacks
FROM lists t JOIN lists e ON e.country_code = t.country_code AND e.day = t.day - 1
