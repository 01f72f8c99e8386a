SELECT
    * EXCLUDE (collected_at, posting_key, filled_fields),
    count(*) OVER (PARTITION BY posting_key) AS copies
FROM ${keyed_postings}
QUALIFY row_id = min(row_id) OVER (PARTITION BY posting_key)
