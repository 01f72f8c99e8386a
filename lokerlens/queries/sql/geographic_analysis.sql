SELECT
    city,
    count(*) AS postings,
    count(salary) AS salaried,
    round_even(avg(salary), 0) AS avg_salary,
    round_even(median(salary), 0) AS median_salary
FROM ${described_postings}
GROUP BY city
