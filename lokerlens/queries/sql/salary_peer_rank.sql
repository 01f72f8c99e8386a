SELECT
    row_id,
    city,
    experience_group,
    salary,
    count(*) OVER alike AS peers,
    percent_rank() OVER (PARTITION BY city, experience_group ORDER BY salary) AS share_below,
    median(salary) OVER alike AS peer_median,
    salary / nullif(peer_median, 0) AS median_ratio
FROM ${described_postings}
WHERE salary IS NOT NULL
WINDOW alike AS (PARTITION BY city, experience_group)
