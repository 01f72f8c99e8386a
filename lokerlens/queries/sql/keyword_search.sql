SELECT * EXCLUDE (collected_at)
FROM raw_postings
WHERE contains(
    lower(
        concat_ws(' ', job_title, company_name, location, job_requirements, job_responsibilities)
    ),
    'sql'
)
