SELECT run_date, country_code, count(*) AS raw_rows, count(DISTINCT day) AS valid_days,
    count(DISTINCT video_id) FILTER (c.category_id IS NOT NULL) AS dimension_videos,
    count(video_sk) AS joined_rows,
    count(DISTINCT (video_id, day)) FILTER (video_sk IS NOT NULL AND day IS NOT NULL AND views IS NOT NULL)
        AS kept_rows
FROM staged s LEFT JOIN videos_after USING (video_id) LEFT JOIN categories_after c ON c.category_id = s.category_id
GROUP BY run_date, country_code
