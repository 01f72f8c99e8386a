SELECT
    dimension,
    group_name,
    round_even(avg(salary_avg_numeric), 0) AS avg_salary,
    round_even(median(salary_avg_numeric), 0) AS median_salary,
    count(*) AS salaried
FROM ${clean_postings} UNPIVOT (group_name FOR dimension IN (experience_group, education_min))
WHERE salary_avg_numeric IS NOT NULL
GROUP BY dimension, group_name
