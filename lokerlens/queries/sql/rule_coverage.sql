WITH tried AS MATERIALIZED (
    SELECT row_id, rule_set, lower(cell) AS cell
    FROM (
        SELECT
            row_id,
            education_req AS education,
            experience_level AS experience,
            location AS city,
            location AS city_dash
        FROM ${clean_postings}
    ) UNPIVOT (cell FOR rule_set IN (education, experience, city, city_dash))
), hits AS MATERIALIZED (
    SELECT
        row_id,
        rule_set,
        rule_id,
        rule_id = min(rule_id) OVER (PARTITION BY row_id, rule_set) AS decides
    FROM tried JOIN keyword_rules USING (rule_set)
    WHERE contains(cell, lower(keyword))
)
SELECT
    rule_id,
    rule_set,
    (SELECT count(*) FROM hits WHERE rule_id = r.rule_id) AS "matched",
    (SELECT count(*) FROM hits WHERE rule_id = r.rule_id AND decides) AS decided,
    (SELECT count(*) FROM tried WHERE rule_set = r.rule_set)
        - (SELECT count(*) FROM hits WHERE rule_set = r.rule_set AND decides) AS set_unmatched
FROM keyword_rules r
WHERE rule_set IN ('education', 'experience', 'city', 'city_dash')
