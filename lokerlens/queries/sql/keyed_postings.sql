-- Raw postings with their posting key and their number of filled fields.
SELECT
    *,
    list_prepend(coalesce(source_platform, ''), list_transform(
        [job_title, company_name, location, posted_date],
        lambda cell: lower(
            regexp_replace(coalesce(cell, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
        )
    )) AS posting_key,
    len(list_filter(
        [
            job_title, company_name, location, job_type, experience_level, education_req,
            salary_range, job_requirements, job_responsibilities, posted_date
        ],
        lambda cell: NOT regexp_full_match(cell, '[\t-\r\x85\pZ]*')
    ))::INT AS filled_fields
FROM raw_postings
