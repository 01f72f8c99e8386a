WITH judged AS (
    SELECT
        *,
        make_timestamp(epoch_us(collected_at))::DATE AS collected_day,
        row_id > min(row_id) OVER (PARTITION BY posting_key) AS is_repeat,
        regexp_extract(posted_date, '^[\t-\r\x85\pZ]*(\d{4}-\d\d-\d\d)[\t-\r\x85\pZ]*$', 1)
            AS written,
        CASE WHEN written >= '0001' THEN try_cast(written AS DATE) END AS posted_day
    FROM ${keyed_postings}
)
SELECT
    coalesce(source_platform, '') AS source_platform,
    date_trunc('week', collected_day)::DATE AS week_start,
    count(*) AS collected,
    count(*) FILTER (is_repeat) AS repeats,
    count(*) FILTER (filled_fields >= 8) AS complete,
    avg(filled_fields) AS avg_filled,
    count(*) FILTER (posted_day IS NULL) AS undated,
    count(*) FILTER (collected_day - posted_day > 30) AS stale
FROM judged
GROUP BY 1, 2
