WITH listed AS (
    SELECT
        crawl_id,
        fetch_id,
        unnest(locations) AS location,
        generate_subscripts(locations, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(body, '<loc>(.*?)</loc>', 1) AS locations
        FROM sitemap_files
        WHERE http_status < 400
    )
), normalised AS (
    SELECT
        crawl_id,
        replace(
            replace(location, 'http://', 'https://'),
            'https://www.apiboard.example',
            'https://apiboard.example'
        ) AS url,
        min([fetch_id, place]) AS first_appears
    FROM listed
    WHERE contains(location, '/opportunities/')
    GROUP BY ALL
)
SELECT
    crawl_id,
    row_number() OVER (PARTITION BY crawl_id ORDER BY first_appears)::INT AS url_no,
    url
FROM normalised
