WITH sightings AS (
    SELECT
        row_id,
        make_timestamp(epoch_us(collected_at)) AS seen_at,
        min(row_id) OVER (PARTITION BY posting_key) AS posting_id,
        list_transform(
            [salary_range, job_requirements],
            lambda cell:
                regexp_replace(coalesce(cell, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
        ) AS terms
    FROM ${keyed_postings}
), changes AS (
    SELECT *, terms IS DISTINCT FROM lag(terms) OVER in_order AS opens
    FROM sightings
    WINDOW in_order AS (PARTITION BY posting_id ORDER BY seen_at, row_id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY posting_id ORDER BY seen_at, row_id) AS number
    FROM changes
)
SELECT
    posting_id,
    number::INT AS version_no,
    terms[1] AS salary_range,
    terms[2] AS job_requirements,
    min(seen_at) AS valid_from,
    lead(min(seen_at)) OVER (PARTITION BY posting_id ORDER BY number) AS valid_to,
    count(*) AS sightings
FROM numbered
GROUP BY posting_id, number, terms
