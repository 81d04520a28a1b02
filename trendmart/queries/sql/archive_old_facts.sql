SELECT video_id, trending_date, views, likes, dislikes, comment_count, country_code,
    if(trending_date < DATE '2024-01-25', 'archive', 'live') AS place, f.is_new
FROM facts_after f JOIN videos_after USING (video_sk)
WHERE video_id IS NOT NULL
