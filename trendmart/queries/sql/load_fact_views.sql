SELECT * FROM facts_after
WHERE NOT is_new
    OR (video_sk IN (SELECT video_sk FROM stored_videos)
        AND trending_date IN (SELECT trending_date FROM stored_dates))
