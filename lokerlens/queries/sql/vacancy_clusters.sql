WITH RECURSIVE postings AS MATERIALIZED (
    SELECT *, lower(job_title) AS title, lower(job_responsibilities) AS duties
    FROM ${described_postings}
), links AS MATERIALIZED (
    SELECT a.row_id AS source, b.row_id AS target
    FROM postings a JOIN postings b USING (company_key, duties)
    UNION ALL
    SELECT a.row_id, b.row_id
    FROM postings a JOIN postings b USING (company_key, title, city)
    WHERE abs(a.posted_day - b.posted_day) <= 14
), reached (origin, row_id) AS (
    SELECT row_id, row_id FROM postings
    UNION
    SELECT origin, target FROM reached JOIN links ON row_id = source WHERE origin < target
)
SELECT
    row_id,
    min(origin) AS cluster_id,
    count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY row_id
