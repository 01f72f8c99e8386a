WITH sighted AS (
    SELECT DISTINCT row_id, make_timestamp(epoch_us(collected_at))::DATE AS collected_day, skill
    FROM (
        SELECT
            row_id,
            collected_at,
            unnest(regexp_extract_all(lower(job_requirements), '[\pL\pN_]+')) AS word
        FROM raw_postings
    )
    JOIN skill_patterns USING (word)
    WHERE pattern_set = 'dash16'
)
SELECT collected_day - age AS window_start, skill, count(*) AS sightings
FROM (SELECT *, unnest(range(7))::INT AS age FROM sighted)
GROUP BY ALL
