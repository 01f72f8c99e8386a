WITH postings AS MATERIALIZED (
    FROM ${described_postings} WHERE company_key IS NOT NULL
), names AS (
    SELECT company_key, first(company_name ORDER BY n DESC, company_name) AS usual_name
    FROM (SELECT company_key, company_name, count(*) AS n FROM postings GROUP BY ALL)
    GROUP BY company_key
), wanted AS (
    SELECT company_key, list(skill ORDER BY n DESC, skill)[1:3] AS skills
    FROM (
        SELECT company_key, skill, count(*) AS n
        FROM postings JOIN ${posting_skills} USING (row_id)
        GROUP BY ALL
    )
    GROUP BY company_key
)
SELECT
    company_key,
    usual_name AS company_name,
    count(*) AS postings,
    count(DISTINCT source_platform) AS platforms,
    count(DISTINCT city) AS cities,
    median(salary) AS median_salary,
    coalesce(skills, []) AS top_skills
FROM postings JOIN names USING (company_key) LEFT JOIN wanted USING (company_key)
GROUP BY company_key, usual_name, skills
