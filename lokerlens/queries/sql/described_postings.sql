-- Cleaned postings with everything that the analyses derive from a single row.
SELECT
    *,
    salary_avg_numeric AS salary,
    CASE WHEN location IS NULL THEN 'Unknown' ELSE (
        SELECT coalesce(arg_min(category, rule_id), 'Lainnya') FROM keyword_rules
        WHERE rule_set = 'city' AND contains(lower(location), lower(keyword))
    ) END AS city,
    CASE WHEN location IS NULL THEN 'Unknown' ELSE (
        SELECT coalesce(arg_min(category, rule_id), 'Lainnya') FROM keyword_rules
        WHERE rule_set = 'city_dash' AND contains(lower(location), lower(keyword))
    ) END AS dashboard_city,
    -- In full Unicode lower case the dotted I keeps its dot, which lower() here would drop.
    nullif(array_to_string(list_filter(
        regexp_extract_all(lower(replace(company_name, 'İ', 'i' || chr(775))), '[\pL\pN]+'),
        lambda word: word NOT IN ('pt', 'cv', 'tbk')
    ), ' '), '') AS company_key,
    CASE WHEN regexp_full_match(posted_date, '\d{4}-\d\d-\d\d') AND posted_date >= '0001'
        THEN try_cast(posted_date AS DATE)
    END AS posted_day,
    regexp_extract_all(lower(coalesce(job_requirements, '')), '[\pL\pN_]+') AS words,
    -- The word boundary knows only ASCII here, so other characters become a blank or an underscore.
    regexp_extract_all(
        regexp_replace(
            regexp_replace(lower(coalesce(job_requirements, '')), '[^\pL\pN[:ascii:]]', ' ', 'g'),
            '[^[:ascii:]]', '_', 'g'
        ),
        '\b[a-z0-9+#./]+\b'
    ) AS tokens
FROM ${clean_postings}
