SELECT
    experience_group,
    count(*) AS salaried,
    least(min(salary) FILTER (salary >= low_fence), lower_quartile) / 1e6 AS whisker_low,
    lower_quartile / 1e6 AS q1,
    median(salary) / 1e6 AS median,
    upper_quartile / 1e6 AS q3,
    greatest(max(salary) FILTER (salary <= high_fence), upper_quartile) / 1e6 AS whisker_high,
    count(*) FILTER (salary NOT BETWEEN low_fence AND high_fence) AS outliers
FROM ${fenced_salaries}
GROUP BY experience_group, lower_quartile, upper_quartile
