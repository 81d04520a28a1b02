SELECT run_date, country_code, strftime(run_date, '%Y_%m_%d') || '_' || country_code || '_videos' AS file_label,
    count(*) AS row_count, sum(views)::BIGINT AS views_sum,
    run_date = (SELECT max(run_date) FROM staged_rows) AS published_now
FROM staged_rows
GROUP BY run_date, country_code
