WITH pairs AS MATERIALIZED ${posting_skills}, counted AS (
    SELECT
        'experience_group' AS dimension, experience_group AS group_name, skill, count(*) AS postings
    FROM pairs WHERE experience_group IN ('Fresh Graduate', 'Junior', 'Mid', 'Senior') GROUP BY ALL
    UNION ALL
    SELECT 'education_min', education_min, skill, count(*)
    FROM pairs WHERE education_min IN ('SMA/SMK', 'D3', 'S1', 'S2') GROUP BY ALL
)
SELECT
    dimension,
    group_name,
    row_number() OVER (PARTITION BY dimension, group_name ORDER BY postings DESC, skill)::INT
        AS skill_rank,
    skill,
    postings
FROM counted
QUALIFY skill_rank <= 10
