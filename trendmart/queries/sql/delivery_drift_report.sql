WITH files AS (
    SELECT run_date, country_code, count(*) AS row_count,
        count(*) FILTER (video_id IS NULL OR day IS NULL OR views IS NULL) AS unusable,
        count(DISTINCT (video_id, category_id)) AS videos,
        row_number() OVER (PARTITION BY country_code ORDER BY run_date) AS file_no
    FROM staged GROUP BY run_date, country_code
),
mix AS (
    SELECT run_date, country_code, file_no, category_id, count(DISTINCT (video_id, category_id)) AS members
    FROM staged JOIN files USING (run_date, country_code) GROUP BY ALL
),
sides AS (
    SELECT f.run_date, f.country_code, videos, sum(if(m.file_no = f.file_no, members, 0)) AS now,
        sum(members) - now AS earlier
    FROM files f JOIN mix m ON m.country_code = f.country_code AND f.file_no - m.file_no BETWEEN 0 AND 4
    WHERE f.file_no > 1
    GROUP BY f.run_date, f.country_code, videos, category_id
),
shifts AS (
    SELECT run_date, country_code, round(sum(abs(now / videos - earlier / pooled)) / 2, 9) AS category_shift,
        (sum(sqrt(now / videos)) / 2 + sqrt(ln(20) / 2)) * sqrt(1 / videos + 1 / pooled) AS chance_shift
    FROM (SELECT *, sum(earlier) OVER (PARTITION BY run_date, country_code) AS pooled FROM sides)
    GROUP BY run_date, country_code, videos, pooled
),
compared AS (
    SELECT run_date, country_code, row_count, avg(row_count) OVER earlier AS usual_rows,
        unusable / row_count AS unusable_share,
        sum(unusable) OVER earlier / sum(row_count) OVER earlier AS usual_unusable_share, category_shift, chance_shift
    FROM files LEFT JOIN shifts USING (run_date, country_code)
    WINDOW earlier AS (PARTITION BY country_code ORDER BY run_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
)
SELECT *, concat_ws(',',
    CASE WHEN row_count > 2 * usual_rows OR usual_rows > 2 * row_count THEN 'volume' END,
    CASE WHEN unusable_share - usual_unusable_share > 0.1 THEN 'unusable_rows' END,
    CASE WHEN category_shift - chance_shift > 0.1 THEN 'category_mix' END) AS alerts
FROM compared
