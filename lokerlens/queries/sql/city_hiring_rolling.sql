SELECT
    city,
    posted_day + age AS as_of,
    count(*) FILTER (age = 0) AS new_postings,
    count(*) AS active_postings,
    count(DISTINCT company_key) AS active_companies
FROM (
    SELECT city, company_key, posted_day, unnest(range(30))::INT AS age
    FROM ${described_postings}
    WHERE posted_day IS NOT NULL
)
GROUP BY ALL
