WITH wordings AS (
    SELECT experience_level, experience_group, count(*) AS postings
    FROM ${clean_postings}
    WHERE experience_level IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN experience_level LIKE '<%' THEN 0
        ELSE try_cast(regexp_extract(experience_level, '[0-9]+') AS INT) // CASE regexp_extract(
            lower(experience_level),
            '(?s)[0-9](?:.*?[^a-z])??(tahun|thn|year|yr|bulan|bln|month|minggu|week|hari|day)s?\b',
            1
        )
            WHEN 'bulan' THEN 12 WHEN 'bln' THEN 12 WHEN 'month' THEN 12
            WHEN 'minggu' THEN 52 WHEN 'week' THEN 52
            WHEN 'hari' THEN 365 WHEN 'day' THEN 365
            ELSE 1
        END
    END AS min_years,
    CASE
        WHEN min_years = 0 THEN 'Fresh Graduate'
        WHEN min_years <= 2 THEN 'Junior'
        WHEN min_years <= 5 THEN 'Mid'
        WHEN min_years > 5 THEN 'Senior'
    END AS group_by_years,
    group_by_years != experience_group AS is_misgrouped
FROM wordings
