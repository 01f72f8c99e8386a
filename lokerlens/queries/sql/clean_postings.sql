WITH distinct_rows AS (
    SELECT min(row_id) AS row_id, * EXCLUDE (row_id, collected_at) FROM ${raw_rows} GROUP BY ALL
), trimmed AS (
    SELECT
        row_id,
        regexp_replace(COLUMNS(* EXCLUDE (row_id)), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM distinct_rows
), cells AS (
    SELECT
        row_id,
        CASE
            WHEN COLUMNS(* EXCLUDE (row_id)) NOT IN ('', 'nan', 'NaN', 'None')
            THEN COLUMNS(* EXCLUDE (row_id))
        END
    FROM trimmed
), parsed AS (
    SELECT
        *,
        regexp_extract_all(regexp_replace(salary_range, '[.,]', '', 'g'), '[0-9]+') AS figures,
        regexp_extract_all(
            lower(concat_ws(' ', job_requirements, job_responsibilities)), '[\pL\pN_]+'
        ) AS words
    FROM cells
)
SELECT
    * EXCLUDE (figures, words) REPLACE (
        CASE job_type
            WHEN 'FULL_TIME' THEN 'Full Time'
            WHEN 'CONTRACTOR' THEN 'Contract'
            WHEN 'INTERN' THEN 'Internship'
            ELSE job_type
        END AS job_type
    ),
    (
        SELECT coalesce(arg_min(category, rule_id), 'Unknown') FROM keyword_rules
        WHERE rule_set = 'education' AND contains(lower(education_req), lower(keyword))
    ) AS education_min,
    list_avg(figures[1:2]::DOUBLE[]) AS salary_avg_numeric,
    (
        SELECT coalesce(arg_min(category, rule_id), 'Unknown') FROM keyword_rules
        WHERE rule_set = 'experience' AND contains(lower(experience_level), lower(keyword))
    ) AS experience_group,
    list_has_any(words, ['sales', 'marketing'])::INT AS req_sales,
    list_has_any(words, ['excel', 'microsoft', 'office'])::INT AS req_excel_office,
    list_has_any(words, ['komunikasi', 'communication'])::INT AS req_komunikasi,
    list_has_any(words, ['inggris', 'english'])::INT AS req_english
FROM parsed
