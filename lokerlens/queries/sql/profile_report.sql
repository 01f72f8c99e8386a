WITH cleaned AS MATERIALIZED (
    SELECT COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM ${clean_postings}
), gaps AS (
    SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM cleaned
)
SELECT 'shape' AS section, 'rows' AS item, count(*) AS n FROM cleaned
UNION ALL SELECT 'shape', 'columns', 18
UNION ALL SELECT 'nulls', field, n FROM gaps UNPIVOT (n FOR field IN (COLUMNS(*)))
UNION ALL
SELECT 'duplicates', 'rows', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cleaned))
FROM cleaned
UNION ALL
SELECT 'source_platform', source_platform, count(*) FROM cleaned
WHERE source_platform IS NOT NULL GROUP BY 2
UNION ALL SELECT 'experience_group', experience_group, count(*) FROM cleaned GROUP BY 2
UNION ALL SELECT 'education_req', coalesce(education_req, ''), count(*) FROM cleaned GROUP BY 2
UNION ALL
SELECT 'experience_level', coalesce(experience_level, ''), count(*) FROM cleaned GROUP BY 2
UNION ALL SELECT 'job_type', coalesce(job_type, ''), count(*) FROM cleaned GROUP BY 2
UNION ALL (
    SELECT 'job_title', job_title, count(*) FROM cleaned
    WHERE job_title IS NOT NULL GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 10
)
