WITH counted AS (
    SELECT
        experience_group,
        count(*) FILTER (skill_type = 'Hard Skill') AS hard_skill,
        count(*) FILTER (skill_type = 'Soft Skill') AS soft_skill,
        hard_skill + soft_skill AS total
    FROM ${posting_skills}
    GROUP BY experience_group
), shared AS (
    SELECT
        *,
        CASE WHEN sum(hard_skill) OVER () > 0 AND sum(soft_skill) OVER () > 0
            THEN nullif(total, 0)
        END AS whole
    FROM counted
)
SELECT
    * EXCLUDE (whole),
    round_even(1000 * hard_skill / whole, 0) / 10 AS hard_pct,
    round_even(1000 * soft_skill / whole, 0) / 10 AS soft_pct
FROM shared
