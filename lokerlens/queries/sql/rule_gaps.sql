SELECT rule_set, cell AS "value", count(*) AS postings
FROM (
    SELECT
        education_req AS education,
        experience_level AS experience,
        location AS city,
        location AS city_dash
    FROM ${clean_postings}
) UNPIVOT (cell FOR rule_set IN (education, experience, city, city_dash)) tried
WHERE NOT EXISTS (
    FROM keyword_rules WHERE rule_set = tried.rule_set AND contains(lower(cell), lower(keyword))
)
GROUP BY ALL
