WITH largest AS (
    SELECT city, count(*) AS city_postings
    FROM ${described_postings}
    GROUP BY city
    ORDER BY city_postings DESC, city
    LIMIT 5
)
SELECT
    city,
    row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, skill_order)::INT AS skill_rank,
    skill,
    count(*) AS postings,
    round_even(1000 * count(*) / city_postings, 0) / 10 AS percentage
FROM ${held_skills} JOIN largest USING (city)
WHERE pattern_set = 'geo12' AND held
GROUP BY city, city_postings, skill, skill_order
QUALIFY skill_rank <= 8
