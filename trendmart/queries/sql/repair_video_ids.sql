WITH marked AS (
    SELECT *, coalesce(length(video_id) = 11, false) AS intact,
        CASE WHEN intact THEN video_id
            WHEN regexp_full_match(string_split(thumbnail_link, '/')[-2], '[A-Za-z0-9_-]{11}')
                AND string_split(thumbnail_link, '/')[-3] != ''
            THEN string_split(thumbnail_link, '/')[-2] END AS own_id
    FROM staged
),
sole AS (
    SELECT channel_title, publish_time, any_value(own_id) AS sole_id
    FROM marked WHERE published IS NOT NULL
    GROUP BY channel_title, publish_time
    HAVING count(DISTINCT own_id) = 1
)
SELECT row_id, run_date, country_code, video_id AS delivered_id, coalesce(own_id, sole_id, video_id) AS video_id,
    CASE WHEN own_id IS NOT NULL THEN 'thumbnail' WHEN sole_id IS NOT NULL THEN 'publication' ELSE 'none' END
        AS id_source
FROM marked LEFT JOIN sole USING (channel_title, publish_time)
WHERE NOT intact
