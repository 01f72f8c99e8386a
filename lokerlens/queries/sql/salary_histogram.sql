WITH paid AS MATERIALIZED (
    SELECT salary_avg_numeric AS salary FROM ${clean_postings} WHERE salary IS NOT NULL
), extent AS (
    SELECT
        if(min(salary) = max(salary), 500000, 0) AS margin,
        min(salary) - margin AS lowest,
        max(salary) + margin - lowest AS span
    FROM paid
    HAVING count(*) > 0
), bins AS (
    SELECT unnest(range(1, 21))::INT AS bin_no, lowest, span FROM extent
)
SELECT
    bin_no,
    (lowest + span * (bin_no - 1) / 20) / 1e6 AS lower_millions,
    (lowest + span * bin_no / 20) / 1e6 AS upper_millions,
    (SELECT count(*) FROM paid WHERE least(floor((salary - lowest) * 20 / span) + 1, 20) = bin_no)
        AS postings
FROM bins
