WITH weekly AS (
    SELECT
        skill,
        date_trunc('week', posted_day)::DATE AS week_start,
        count(*) AS week_postings,
        count(*) FILTER (held) AS holders
    FROM ${held_skills}
    WHERE pattern_set = 'dash16' AND posted_day IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    holders / week_postings AS "share",
    sum(holders) OVER four_weeks / sum(week_postings) OVER four_weeks AS trailing_share
FROM weekly
WINDOW four_weeks AS (PARTITION BY skill ORDER BY week_start RANGE INTERVAL 21 DAYS PRECEDING)
