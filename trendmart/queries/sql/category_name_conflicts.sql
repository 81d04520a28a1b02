SELECT category_id, category_name,
    count(*) OVER (PARTITION BY category_id) AS names_for_id,
    count(*) OVER (PARTITION BY category_name) AS ids_for_name,
    count(country_code) AS row_count, count(DISTINCT country_code) AS countries,
    bool_or(country_code IS NULL) AS is_stored
FROM (
    SELECT category_id, category_name, country_code FROM staged_rows
    UNION ALL
    SELECT category_id, category_name, NULL FROM stored_categories
)
WHERE category_id IS NOT NULL AND category_name IS NOT NULL
GROUP BY category_id, category_name
QUALIFY names_for_id > 1 OR ids_for_name > 1
