WITH pairs AS MATERIALIZED (
    SELECT row_id, skill, count(*) OVER (PARTITION BY skill) AS holders FROM ${posting_skills}
)
SELECT
    a.skill AS skill_a,
    b.skill AS skill_b,
    count(*) AS postings_both,
    a.holders AS postings_a,
    b.holders AS postings_b,
    count(*) * (SELECT count(*) FROM ${clean_postings}) / (a.holders * b.holders) AS lift,
    count(*) / (a.holders + b.holders - count(*)) AS jaccard
FROM pairs a JOIN pairs b USING (row_id)
WHERE a.skill < b.skill
GROUP BY a.skill, b.skill, a.holders, b.holders
HAVING count(*) >= 3
