WITH per_stratum AS (
    SELECT
        skill,
        count(*) FILTER (held) AS with_skill,
        sum(salary) FILTER (held) AS pay_with,
        avg(salary) FILTER (NOT held) AS mean_without
    FROM ${held_skills}
    WHERE pattern_set = 'salary14' AND salary IS NOT NULL
    GROUP BY skill, city, experience_group, education_min
    HAVING bool_or(held) AND bool_or(NOT held)
)
SELECT
    skill,
    count(*) AS strata,
    sum(with_skill)::BIGINT AS holders,
    sum(pay_with) / holders AS avg_salary_with,
    sum(mean_without * with_skill) / holders AS avg_salary_peers,
    avg_salary_with / nullif(avg_salary_peers, 0) AS premium_ratio
FROM per_stratum
GROUP BY skill
HAVING holders >= 3
