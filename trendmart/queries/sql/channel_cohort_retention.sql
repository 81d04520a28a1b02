WITH active AS (
    SELECT DISTINCT channel_id, date_trunc('week', trending_date)::DATE AS week FROM channel_facts
),
cohorts AS (
    SELECT channel_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM active
    GROUP BY channel_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS channels, cohort_size,
    count(*) / cohort_size AS share
FROM active JOIN cohorts USING (channel_id)
GROUP BY cohort_week, weeks_later, cohort_size
