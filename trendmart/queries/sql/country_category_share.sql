WITH counts AS (
    SELECT country_code, category_id, count(*) AS listings
    FROM (
        SELECT country_code, arg_min(category_id, arrival) AS category_id
        FROM staged
        WHERE video_id IS NOT NULL AND day IS NOT NULL AND category_id IS NOT NULL
        GROUP BY country_code, video_id, day
    )
    GROUP BY country_code, category_id
)
SELECT *, listings / sum(listings) OVER (PARTITION BY country_code) AS share,
    share / (sum(listings) OVER (PARTITION BY category_id) / sum(listings) OVER ()) AS lift
FROM counts
