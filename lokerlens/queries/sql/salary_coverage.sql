SELECT
    count(*) AS postings,
    count(salary_avg_numeric) AS salaried,
    round_even(1000 * salaried / nullif(postings, 0), 0) / 10 AS percentage
FROM ${clean_postings}
