SELECT
    skill,
    count(*) FILTER (experience_group = 'Fresh Graduate') AS fresh_graduate,
    count(*) FILTER (experience_group = 'Junior') AS junior,
    count(*) FILTER (experience_group = 'Mid') AS mid,
    count(*) FILTER (experience_group = 'Senior') AS senior,
    count(*) FILTER (experience_group = 'Unknown') AS "unknown",
    count(*) AS total
FROM ${posting_skills}
GROUP BY skill
