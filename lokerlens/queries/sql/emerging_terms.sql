WITH postings AS (
    SELECT
        tokens,
        make_timestamp(epoch_us(collected_at))::DATE AS collected_day,
        max(collected_day) OVER () - collected_day < 28 AS is_recent
    FROM ${described_postings} JOIN (SELECT row_id, collected_at FROM raw_postings) USING (row_id)
), mentions AS (
    SELECT
        is_recent,
        count(*) FILTER (is_recent) OVER () AS all_recent,
        count(*) FILTER (NOT is_recent) OVER () AS all_earlier,
        unnest(list_distinct(tokens)) AS token
    FROM postings
)
SELECT
    token,
    count(*) FILTER (is_recent) AS recent_postings,
    count(*) FILTER (NOT is_recent) AS earlier_postings,
    recent_postings * (all_earlier + 1) / ((earlier_postings + 1) * all_recent) AS growth
FROM mentions
WHERE regexp_matches(token, '[a-z]') AND token NOT IN (SELECT term FROM skill_vocab)
GROUP BY token, all_recent, all_earlier
HAVING recent_postings >= 3 AND growth >= 2
