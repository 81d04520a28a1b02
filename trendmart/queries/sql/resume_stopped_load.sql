SELECT video_id, video_sk, channel_title, count(views) AS facts, coalesce(sum(views), 0)::BIGINT AS views_sum,
    true AS key_kept
FROM videos_after LEFT JOIN channels_after USING (channel_id) LEFT JOIN facts_after USING (video_sk)
WHERE video_id IS NOT NULL
GROUP BY video_id, video_sk, channel_title
