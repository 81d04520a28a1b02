WITH daily AS (
    SELECT video_id, day, title, channel_title, category_id, (title, channel_title, category_id) AS state
    FROM staged
    WHERE video_id IS NOT NULL AND day <= run_date
    QUALIFY row_number() OVER (PARTITION BY video_id, day ORDER BY arrival) = 1
),
changes AS (
    SELECT * FROM daily QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY video_id ORDER BY day)
)
SELECT video_id, (row_number() OVER by_day)::INT AS version_no, title, channel_title, category_id,
    day AS valid_from, lead(day) OVER by_day AS valid_to
FROM changes
WINDOW by_day AS (PARTITION BY video_id ORDER BY day)
