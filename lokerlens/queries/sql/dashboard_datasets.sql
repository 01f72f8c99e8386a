WITH postings AS MATERIALIZED ${described_postings}, holders AS MATERIALIZED (
    SELECT skill, row_id, salary FROM ${held_skills} WHERE pattern_set = 'dash16' AND held
)
SELECT 'kpi' AS dataset, 'postings' AS label, count(*) AS n, NULL::DOUBLE AS value FROM postings
UNION ALL SELECT 'kpi', 'companies', count(DISTINCT company_name), NULL FROM postings
UNION ALL SELECT 'kpi', 'platforms', count(DISTINCT source_platform), NULL FROM postings
UNION ALL
SELECT 'kpi', 'mean_salary', count(salary), avg(salary) / 1e6
FROM postings HAVING count(salary) > 0
UNION ALL
SELECT 'skill_demand', skill, count(row_id), NULL
FROM ${pattern_skills} LEFT JOIN holders USING (skill) WHERE pattern_set = 'dash16' GROUP BY 2
UNION ALL
SELECT 'salary_by_experience', experience_group, count(*), avg(salary) / 1e6
FROM postings WHERE salary IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'salary_by_education', education_min, count(*), avg(salary) / 1e6
FROM postings WHERE salary IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'salary_by_skill', skill, count(*), avg(salary) / 1e6
FROM holders WHERE salary IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'city', dashboard_city, count(*), 100 * count(*) / sum(count(*)) OVER ()
FROM postings GROUP BY 2
UNION ALL
SELECT 'platform', source_platform, count(*), 100 * count(*) / sum(count(*)) OVER ()
FROM postings WHERE source_platform IS NOT NULL GROUP BY 2
