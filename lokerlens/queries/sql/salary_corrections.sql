WITH written AS (
    SELECT
        row_id,
        salary_range,
        salary_avg_numeric,
        '\d+([.,]\d+)*( ?(juta|jt|m|ribu|rb|k)\b)?' AS figure_pattern,
        regexp_full_match(
            regexp_split_to_array(lower(salary_range), figure_pattern)[2],
            '(,-)?\s*([-–—~]|s[./]?d\.?|sampai( dengan)?|hingga|to)\s*(rp\.?|idr)?\s*'
        ) AS is_range,
        regexp_extract_all(lower(salary_range), figure_pattern)[:if(is_range, 2, 1)] AS figures
    FROM ${clean_postings}
), parsed AS (
    SELECT
        *,
        [
            replace(
                regexp_replace(regexp_extract(figure, '[\d.,]+'), '[.,](\d{3})', '\1', 'g'),
                ',', '.'
            )::DOUBLE
            FOR figure IN figures
        ] AS numbers,
        [
            CASE WHEN regexp_matches(figure, '[jm]') THEN 1e6
                WHEN regexp_matches(figure, '[rk]') THEN 1e3
            END
            FOR figure IN figures
        ] AS units
    FROM written
)
SELECT
    row_id,
    salary_range,
    salary_avg_numeric,
    round_even(list_avg([
        numbers[1] * coalesce(units[1], CASE WHEN numbers[1] < 1000 THEN units[2] END, 1),
        numbers[2] * coalesce(units[2], 1)
    ]), 0) AS intended_salary
FROM parsed
WHERE abs(intended_salary - salary_avg_numeric) >= 1
