WITH RECURSIVE cleaned AS MATERIALIZED ${clean_postings}, pairs AS MATERIALIZED ${posting_skills},
subsets (row_id, skills) AS (
    SELECT row_id, [skill] FROM pairs
    UNION ALL
    SELECT row_id, list_append(skills, skill)
    FROM subsets JOIN pairs USING (row_id)
    WHERE skill > skills[-1]
), frequent AS MATERIALIZED (
    SELECT skills, count(*) AS postings, avg(salary_avg_numeric) AS avg_salary
    FROM subsets JOIN cleaned USING (row_id)
    WHERE len(skills) > 1
    GROUP BY skills
    HAVING postings >= 3 AND postings * 200 >= (SELECT count(*) FROM cleaned)
)
SELECT
    array_to_string(skills, ' ') AS skill_set,
    len(skills)::INT AS set_size,
    postings,
    avg_salary,
    NOT EXISTS (
        FROM frequent larger
        WHERE len(larger.skills) > len(own.skills) AND list_has_all(larger.skills, own.skills)
    ) AS is_maximal
FROM frequent own
