WITH shares AS (
    SELECT city, company_key, count(*) AS n, n / sum(n) OVER (PARTITION BY city) AS part
    FROM ${described_postings}
    WHERE company_key IS NOT NULL
    GROUP BY city, company_key
)
SELECT
    city,
    sum(n)::BIGINT AS postings,
    count(*) AS employers,
    first(company_key ORDER BY n DESC, company_key) AS largest_employer,
    max(part) AS largest_share,
    1 / sum(part * part) AS effective_employers
FROM shares
GROUP BY city
