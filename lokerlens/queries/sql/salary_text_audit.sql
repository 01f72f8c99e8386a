SELECT
    coalesce(source_platform, 'Unknown') AS source_platform,
    regexp_replace(lower(salary_range), '[0-9]+', '9', 'g') AS shape,
    count(*) AS postings,
    count(*) FILTER (salary_avg_numeric IS NULL) AS unparsed,
    count(*) FILTER (salary_avg_numeric < 500000) AS too_low,
    count(*) FILTER (salary_avg_numeric > 100000000) AS too_high,
    min(salary_avg_numeric) AS min_salary,
    max(salary_avg_numeric) AS max_salary,
    arg_min(salary_range, row_id) AS example
FROM ${clean_postings}
WHERE salary_range IS NOT NULL
GROUP BY 1, 2
