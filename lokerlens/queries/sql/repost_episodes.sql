WITH role_days AS (
    SELECT company_key, lower(job_title) AS title, city, posted_day, count(*) AS n
    FROM ${described_postings}
    WHERE company_key IS NOT NULL AND job_title IS NOT NULL AND posted_day IS NOT NULL
    GROUP BY ALL
), pauses AS (
    SELECT *, coalesce(posted_day - lag(posted_day) OVER in_order > 30, true) AS opens
    FROM role_days
    WINDOW in_order AS (PARTITION BY company_key, title, city ORDER BY posted_day)
), numbered AS (
    SELECT *, (sum(opens::INT) OVER in_order)::INT AS episode_no
    FROM pauses
    WINDOW in_order AS (PARTITION BY company_key, title, city ORDER BY posted_day)
)
SELECT
    company_key,
    title,
    city,
    episode_no,
    min(posted_day) AS first_day,
    max(posted_day) AS last_day,
    count(*) AS posting_days,
    sum(n)::BIGINT AS postings
FROM numbered
GROUP BY ALL
