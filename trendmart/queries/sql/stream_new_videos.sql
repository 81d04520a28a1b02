SELECT video_id, row_id, run_date, country_code, title, channel_title, channel_id
FROM staged ANTI JOIN stored_videos USING (video_id) LEFT JOIN stored_channels USING (channel_title)
WHERE video_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY arrival) = 1
