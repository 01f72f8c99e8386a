WITH postings AS MATERIALIZED (
    SELECT *, lower(job_title) AS title FROM ${described_postings}
)
SELECT
    own.row_id,
    count(*) OVER (PARTITION BY own.row_id) AS match_count,
    other.row_id AS match_row_id,
    (other.posted_day - own.posted_day)::INT AS day_gap,
    other.salary - own.salary AS salary_gap
FROM postings own JOIN postings other USING (company_key, title, dashboard_city)
WHERE own.source_platform <> other.source_platform AND abs(day_gap) <= 14
QUALIFY row_number() OVER (PARTITION BY own.row_id ORDER BY abs(day_gap), other.row_id) = 1
