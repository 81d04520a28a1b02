SELECT * FROM (
    SELECT s.row_id, s.run_date, s.country_code, s.video_id,
        CASE WHEN s.video_id IS NULL THEN 'no_video_id'
            WHEN v.video_sk IS NULL THEN 'unknown_video'
            WHEN s.day IS NULL THEN 'bad_date'
            WHEN s.views IS NULL THEN 'no_views'
            WHEN f.video_sk IS NOT NULL THEN 'already_stored'
            WHEN w.row_id IS NULL THEN 'duplicate' END AS reason
    FROM staged s
        LEFT JOIN videos_after v ON v.video_id = s.video_id
        LEFT JOIN stored_views f ON f.video_sk = v.video_sk AND f.trending_date = s.day
        LEFT JOIN winners w ON w.row_id = s.row_id
)
WHERE reason IS NOT NULL
