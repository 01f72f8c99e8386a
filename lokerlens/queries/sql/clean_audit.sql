WITH cleaned AS MATERIALIZED ${clean_postings}
SELECT 'before' AS section, 'rows' AS item, count(*) AS n FROM raw_postings
UNION ALL SELECT 'before', 'columns', 11
UNION ALL SELECT 'after', 'rows', count(*) FROM cleaned
UNION ALL SELECT 'after', 'columns', 18
UNION ALL SELECT 'nulls', 'salary_avg_numeric', count(*) - count(salary_avg_numeric) FROM cleaned
UNION ALL SELECT 'nulls', 'education_min', count(*) - count(education_min) FROM cleaned
UNION ALL SELECT 'education_min', education_min, count(*) FROM cleaned GROUP BY education_min
