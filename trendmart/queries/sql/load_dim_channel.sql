SELECT * FROM channels_after WHERE channel_title IS NOT NULL
