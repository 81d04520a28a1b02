SELECT category_id, (row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, tag))::INT AS place, tag,
    count(*) AS videos, count(*) / total AS share
FROM video_tags
    JOIN (SELECT category_id, count(*) AS total FROM stored_videos GROUP BY category_id) USING (category_id)
GROUP BY category_id, tag, total
QUALIFY place <= 20
