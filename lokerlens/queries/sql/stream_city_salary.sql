WITH latest AS (
    SELECT
        regexp_replace(cells.location, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS place,
        regexp_extract_all(regexp_replace(cells.salary_range, '[.,]', '', 'g'), '[0-9]+')
            AS figures,
        list_avg(figures[1:2]::DOUBLE[]) AS salary
    FROM ${postings_upsert} JOIN ${raw_rows} cells USING (row_id)
), located AS (
    SELECT
        salary,
        CASE WHEN coalesce(place, '') IN ('', 'nan', 'NaN', 'None') THEN 'Unknown' ELSE (
            SELECT coalesce(arg_min(category, rule_id), 'Lainnya') FROM keyword_rules
            WHERE rule_set = 'city_dash' AND contains(lower(place), lower(keyword))
        ) END AS city
    FROM latest
)
SELECT city, count(*) AS postings, count(salary) AS salaried, avg(salary) AS avg_salary
FROM located
GROUP BY city
