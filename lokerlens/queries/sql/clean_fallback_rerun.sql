WITH first_run AS MATERIALIZED (
    SELECT
        row_id, NULL AS collected_at, job_title, company_name, location, job_type, experience_level,
        education_req, salary_range, job_requirements, job_responsibilities, posted_date,
        source_platform
    FROM ${clean_postings}
)
SELECT * FROM (
    WITH raw_postings AS (SELECT * FROM first_run)
    SELECT * FROM ${clean_postings}
)
