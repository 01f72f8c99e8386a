-- The salaries of the named experience groups, each with its group's quartiles and fences.
SELECT
    row_id,
    experience_group,
    salary_avg_numeric AS salary,
    quantile_cont(salary, 0.25) OVER peers AS lower_quartile,
    quantile_cont(salary, 0.75) OVER peers AS upper_quartile,
    lower_quartile - 1.5 * (upper_quartile - lower_quartile) AS low_fence,
    upper_quartile + 1.5 * (upper_quartile - lower_quartile) AS high_fence
FROM ${clean_postings}
WHERE salary IS NOT NULL AND experience_group IN ('Fresh Graduate', 'Junior', 'Mid', 'Senior')
WINDOW peers AS (PARTITION BY experience_group)
