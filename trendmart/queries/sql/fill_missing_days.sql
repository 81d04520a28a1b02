WITH holes AS (
    SELECT a.video_sk, a.trending_date, a.views, b.views - a.views AS gain, b.trending_date - a.trending_date AS span
    FROM stored_views a ASOF JOIN stored_views b ON a.video_sk = b.video_sk AND a.trending_date < b.trending_date
)
SELECT video_sk, trending_date, views::DOUBLE AS views, false AS is_estimate FROM stored_views
UNION ALL
SELECT video_sk, trending_date + step::INT, views + gain / span * step, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM holes WHERE span <= 8)
