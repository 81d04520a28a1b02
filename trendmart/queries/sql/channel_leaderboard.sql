WITH peaks AS (
    SELECT channel_id, sum(peak)::BIGINT AS peak_views_sum
    FROM (SELECT channel_id, max(views) AS peak FROM channel_facts GROUP BY channel_id, video_sk)
    GROUP BY channel_id
)
SELECT channel_id, channel_title, count(*) AS facts, count(DISTINCT video_sk) AS videos,
    count(DISTINCT trending_date) AS days, peak_views_sum, rank() OVER (ORDER BY count(*) DESC) AS place
FROM channel_facts JOIN stored_channels USING (channel_id) JOIN peaks USING (channel_id)
GROUP BY channel_id, channel_title, peak_views_sum
