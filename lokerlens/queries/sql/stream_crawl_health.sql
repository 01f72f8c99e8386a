WITH logged AS (
    SELECT 'state_list_pages' AS log_name, fetch_id, fetched_at, http_status FROM state_list_pages
    UNION SELECT 'state_detail_pages', fetch_id, fetched_at, http_status FROM state_detail_pages
    UNION SELECT 'api_responses', fetch_id, fetched_at, http_status FROM api_responses
    UNION SELECT 'sitemap_files', fetch_id, fetched_at, http_status FROM sitemap_files
    UNION SELECT 'public_pages', fetch_id, fetched_at, http_status FROM public_pages
    UNION SELECT 'card_list_pages', fetch_id, fetched_at, http_status FROM card_list_pages
    UNION SELECT 'card_detail_pages', fetch_id, fetched_at, http_status FROM card_detail_pages
)
SELECT
    log_name,
    make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day,
    count(*) AS fetches,
    count(*) FILTER (http_status IS NULL OR http_status >= 400) AS failures,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    count(*) FILTER (http_status IN (403, 429)) AS blocked,
    failures >= 3 AND failures * 10 > fetches AS alert
FROM logged
GROUP BY log_name, fetch_day
