SELECT
    * EXCLUDE (collected_at, posting_key, filled_fields),
    make_timestamp(min(epoch_us(collected_at)) OVER posting) AS first_seen,
    make_timestamp(epoch_us(collected_at)) AS last_seen,
    count(*) OVER posting AS times_seen
FROM ${keyed_postings}
WINDOW posting AS (PARTITION BY posting_key)
QUALIFY row_number() OVER (PARTITION BY posting_key ORDER BY collected_at DESC, row_id DESC) = 1
