SELECT job_title, company_name, location, salary_range, experience_level, education_min
FROM ${clean_postings}
