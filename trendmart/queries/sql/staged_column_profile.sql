WITH cells AS (
    FROM (SELECT run_date, COLUMNS(* EXCLUDE (row_id, run_date))::VARCHAR FROM staged_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (run_date))))
),
typed AS (
    SELECT *, column_name IN ('category_id', 'views', 'likes', 'dislikes', 'comment_count') AS is_integer,
        column_name IN ('comments_disabled', 'ratings_disabled', 'video_error_or_removed') AS is_flag
    FROM cells
)
SELECT run_date, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    (max(length(cell)) FILTER (NOT is_integer AND NOT is_flag))::INT AS max_length,
    min(TRY_CAST(cell AS BIGINT)) FILTER (is_integer) AS min_value,
    max(TRY_CAST(cell AS BIGINT)) FILTER (is_integer) AS max_value
FROM typed
GROUP BY run_date, column_name
