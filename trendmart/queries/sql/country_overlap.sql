WITH lists AS (
    SELECT country_code, list(DISTINCT video_id) AS ids
    FROM staged_rows
    WHERE length(video_id) = 11
    GROUP BY country_code
)
SELECT a.country_code AS country_a, b.country_code AS country_b, len(a.ids) AS videos_a, len(b.ids) AS videos_b,
    len(list_intersect(a.ids, b.ids)) AS shared, shared / len(list_distinct(a.ids || b.ids)) AS jaccard
FROM lists a JOIN lists b ON a.country_code < b.country_code
