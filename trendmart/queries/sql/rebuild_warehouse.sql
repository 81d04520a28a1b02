WITH categories AS (
    SELECT category_id, arg_min(category_name, arrival) AS name
    FROM staged WHERE category_name IS NOT NULL GROUP BY category_id
),
channels AS (
    SELECT channel_title, row_number() OVER (ORDER BY channel_title) AS channel_id
    FROM staged_rows WHERE channel_title IS NOT NULL GROUP BY channel_title
),
videos AS (
    SELECT *, dense_rank() OVER (ORDER BY video_id) AS video_sk
    FROM staged JOIN categories USING (category_id) LEFT JOIN channels USING (channel_title)
    WHERE video_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY arrival) = 1
)
SELECT video_id, w.day AS trending_date, video_sk, channel_id, w.views, w.likes, w.dislikes, w.comment_count,
    w.country_code, v.title, v.channel_title, v.category_id, v.name AS category_name,
    strftime(w.day, '%a') AS day_of_week, month(w.day)::VARCHAR AS month, quarter(w.day)::VARCHAR AS quarter,
    year(w.day)::INT AS year
FROM winners w JOIN videos v USING (video_id)
