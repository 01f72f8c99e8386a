WITH grid AS (
    SELECT unnest(['Fresh Graduate', 'Junior', 'Mid', 'Senior']) AS experience_group, skill
    FROM ${pattern_skills}
    WHERE pattern_set = 'charts10'
)
SELECT
    experience_group,
    skill,
    count(held) AS group_postings,
    count(*) FILTER (held) AS holders,
    coalesce(round_even(1000 * holders / nullif(group_postings, 0), 0) / 10, 0) AS percentage
FROM grid
LEFT JOIN (FROM ${held_skills} WHERE pattern_set = 'charts10') USING (experience_group, skill)
GROUP BY experience_group, skill
