WITH admitted AS (
    SELECT * FROM staged s
    WHERE category_id IN (SELECT category_id FROM stored_categories) OR EXISTS (
        FROM (SELECT DISTINCT category_id, run_date, country_code FROM staged WHERE category_name IS NOT NULL) n
        WHERE n.category_id = s.category_id AND (n.run_date, n.country_code) <= (s.run_date, s.country_code)
    )
),
loaded AS (
    SELECT video_id FROM admitted UNION SELECT video_id FROM stored_videos
),
insertions AS (
    SELECT 'channel' AS kind, min(arrival) AS arrival FROM staged ANTI JOIN stored_channels USING (channel_title)
    WHERE channel_title IS NOT NULL GROUP BY channel_title
    UNION ALL
    SELECT 'category', min(arrival) FROM staged ANTI JOIN stored_categories USING (category_id)
    WHERE category_id IS NOT NULL AND category_name IS NOT NULL GROUP BY category_id
    UNION ALL
    SELECT 'video', min(arrival) FROM admitted ANTI JOIN stored_videos USING (video_id)
    WHERE video_id IS NOT NULL GROUP BY video_id
    UNION ALL
    SELECT 'date', min(arrival) FROM staged ANTI JOIN stored_dates d ON d.trending_date = day
    WHERE day IS NOT NULL GROUP BY day
    UNION ALL
    SELECT 'fact', arrival FROM winners w SEMI JOIN loaded USING (video_id)
    WHERE NOT EXISTS (
        FROM stored_views f JOIN stored_videos v USING (video_sk)
        WHERE v.video_id = w.video_id AND f.trending_date = w.day
    )
)
SELECT run_date, country_code, count(DISTINCT arrival) AS raw_rows,
    count(*) FILTER (kind = 'channel') AS new_channels,
    count(*) FILTER (kind = 'category') AS new_categories,
    count(*) FILTER (kind = 'video') AS new_videos,
    count(*) FILTER (kind = 'date') AS new_dates,
    count(*) FILTER (kind = 'fact') AS new_facts
FROM staged LEFT JOIN insertions USING (arrival)
GROUP BY run_date, country_code
