WITH sides AS (
    SELECT
        skill,
        avg(salary) FILTER (held) AS mean_with,
        avg(salary) FILTER (NOT held) AS mean_without,
        count(*) FILTER (held) AS count_with,
        count(*) FILTER (NOT held) AS count_without
    FROM ${held_skills}
    WHERE pattern_set = 'salary14' AND salary IS NOT NULL
    GROUP BY skill
)
SELECT
    skill,
    round_even(mean_with, 0) AS avg_salary_with,
    round_even(mean_without, 0) AS avg_salary_without,
    round_even(mean_with - mean_without, 0) AS salary_diff,
    count_with,
    count_without,
    row_number() OVER (ORDER BY salary_diff DESC NULLS LAST, skill)::INT AS diff_rank
FROM sides
WHERE count_with >= 3
