SELECT country_code, day AS trending_date, count(*) AS videos, sum(views)::BIGINT AS views_sum,
    sum(deliveries)::BIGINT AS deliveries
FROM (
    SELECT country_code, day, max(views) AS views, count(*) AS deliveries
    FROM measured
    GROUP BY country_code, day, video_id
)
GROUP BY country_code, day
