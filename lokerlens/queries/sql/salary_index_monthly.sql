WITH paid AS (
    SELECT
        date_trunc('month', posted_day)::DATE AS month_start,
        dense_rank() OVER (ORDER BY month_start) AS month_no,
        [city, experience_group, education_min] AS stratum,
        salary
    FROM ${described_postings}
    WHERE posted_day IS NOT NULL AND salary BETWEEN 500000 AND 100000000
), cells AS (
    SELECT month_no, stratum, count(*) AS n, geomean(salary) AS pay FROM paid GROUP BY ALL
), steps AS (
    SELECT
        later.month_no,
        weighted_avg(ln(later.pay / earlier.pay), later.n * earlier.n / (later.n + earlier.n))
            AS step
    FROM cells AS later
    JOIN cells AS earlier
        ON later.stratum = earlier.stratum AND later.month_no = earlier.month_no + 1
    GROUP BY ALL
), levels AS (
    SELECT
        month_start,
        count(*) AS salaried,
        geomean(salary) AS typical_salary,
        (SELECT coalesce(sum(step), 0) FROM steps WHERE steps.month_no <= paid.month_no)
            AS log_level
    FROM paid
    GROUP BY month_start, month_no
)
SELECT
    * EXCLUDE log_level,
    100 * exp(log_level - (SELECT weighted_avg(log_level, salaried) FROM levels)) AS pay_index
FROM levels
