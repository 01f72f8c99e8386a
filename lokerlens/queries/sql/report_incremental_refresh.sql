SELECT
    skill,
    experience_group,
    count(*) AS postings,
    count(salary) AS salaried,
    avg(salary) AS avg_salary
FROM ${held_skills}
WHERE pattern_set = 'dash16' AND held
GROUP BY ALL
