SELECT video_id, video_sk, false AS is_new FROM stored_videos WHERE video_id IS NOT NULL
UNION ALL
SELECT video_id, (SELECT coalesce(max(video_sk), 0) FROM stored_videos) + row_number() OVER (ORDER BY video_id), true
FROM (SELECT video_id FROM staged_rows EXCEPT SELECT video_id FROM stored_videos)
WHERE video_id IS NOT NULL
