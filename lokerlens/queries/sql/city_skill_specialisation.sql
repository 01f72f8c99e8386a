WITH compared AS (
    SELECT city, skill, held, avg(held::INT) OVER (PARTITION BY skill) AS overall_share
    FROM ${held_skills}
    WHERE pattern_set = 'geo12'
)
SELECT
    city,
    skill,
    count(*) AS city_postings,
    count(*) FILTER (held) AS holders,
    avg(held::INT) AS "share",
    avg(held::INT) / nullif(overall_share, 0) AS location_quotient
FROM compared
GROUP BY city, skill, overall_share
