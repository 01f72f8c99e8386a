SELECT
    coalesce(p.city, '(all)') AS city,
    coalesce(p.experience_group, '(all)') AS experience_group,
    coalesce(p.education_min, '(all)') AS education_min,
    count(*) AS postings,
    count(salary) AS salaried,
    avg(salary) AS avg_salary,
    quantile_cont(salary, 0.25) AS p25,
    median(salary) AS median_salary,
    quantile_cont(salary, 0.75) AS p75
FROM ${described_postings} p
GROUP BY CUBE (p.city, p.experience_group, p.education_min)
HAVING count(*) > 0
