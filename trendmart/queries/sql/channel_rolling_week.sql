SELECT d.channel_id, d.trending_date, count(*) FILTER (f.trending_date = d.trending_date) AS facts_today,
    count(*) AS facts_7d, count(DISTINCT video_sk) AS videos_7d, max(views) AS max_views_7d
FROM (SELECT DISTINCT channel_id, trending_date FROM channel_facts) d
    JOIN channel_facts f
    ON f.channel_id = d.channel_id AND f.trending_date BETWEEN d.trending_date - 6 AND d.trending_date
GROUP BY d.channel_id, d.trending_date
