-- Raw postings with null markers as nulls.
SELECT
    row_id,
    collected_at,
    CASE
        WHEN COLUMNS(* EXCLUDE (row_id, collected_at)) NOT IN
            ('', 'NA', 'N/A', 'n/a', '#N/A', '<NA>', 'NULL', 'null', 'nan', 'NaN', 'None')
        THEN COLUMNS(* EXCLUDE (row_id, collected_at))
    END
FROM raw_postings
