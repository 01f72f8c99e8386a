WITH postings AS MATERIALIZED ${described_postings}, holders AS MATERIALIZED (
    FROM ${held_skills} WHERE pattern_set = 'charts10' AND held
), named_groups AS (
    SELECT unnest(['Fresh Graduate', 'Junior', 'Mid', 'Senior']) AS experience_group
)
SELECT
    if(skill_type = 'Hard Skill', 'top_hard', 'top_soft') AS dataset,
    term AS label,
    occurrences AS n,
    NULL::DOUBLE AS value
FROM ${ranked_terms}
WHERE vocab = 'skills' AND skill_rank <= 12 AND skill_type IN ('Hard Skill', 'Soft Skill')
UNION ALL
SELECT 'experience', experience_group, count(*), 100 * count(*) / sum(count(*)) OVER ()
FROM postings WHERE experience_group <> 'Unknown' GROUP BY 2
UNION ALL
SELECT 'education', education_min, count(*), NULL FROM postings GROUP BY 2
UNION ALL
SELECT 'platform', source_platform, count(*), NULL
FROM postings WHERE source_platform IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'salary', 'mean', count(salary), avg(salary) / 1e6 FROM postings HAVING count(salary) > 0
UNION ALL
SELECT 'salary', 'median', count(salary), median(salary) / 1e6
FROM postings HAVING count(salary) > 0
UNION ALL
SELECT 'skill_salary', skill, count(salary), avg(salary) / 1e6
FROM holders GROUP BY 2 HAVING count(salary) >= 3
UNION ALL
SELECT 'hard_flags', experience_group, count(*) FILTER ('Hard Skill' IN skill_types), NULL
FROM named_groups LEFT JOIN holders USING (experience_group) GROUP BY 2
UNION ALL
SELECT 'soft_flags', experience_group, count(*) FILTER ('Soft Skill' IN skill_types), NULL
FROM named_groups LEFT JOIN holders USING (experience_group) GROUP BY 2
