WITH traces AS (
    SELECT video_id, 'staged' AS place, video_error_or_removed AS removed FROM staged_rows
    UNION ALL SELECT video_id, 'videos', video_error_or_removed FROM stored_videos
    UNION ALL SELECT video_id, 'facts', false FROM stored_views JOIN stored_videos USING (video_sk)
)
SELECT video_id, length(video_id) = 11 AND bool_or(removed IS TRUE) AS is_gone,
    count(*) FILTER (place = 'staged') AS staged_before, if(is_gone, 0, staged_before) AS staged_after,
    count(*) FILTER (place = 'videos') AS videos_before, if(is_gone, 0, videos_before) AS videos_after,
    count(*) FILTER (place = 'facts') AS facts_before, if(is_gone, 0, facts_before) AS facts_after
FROM traces WHERE video_id IS NOT NULL GROUP BY video_id
