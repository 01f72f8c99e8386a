"""Reference implementations of the exact corpus reports, in DuckDB SQL over the same tables.

The queries use brute-force comparisons, so they only suit small tables, and they assume ``doc_id``
is unique and non-null. The tests check each report against its reference query.
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents),
places AS (SELECT doc_id, bytes, unnest(range(1, octet_length(bytes) + 1)) AS place FROM texts),
passages AS (SELECT doc_id, place, bytes[place:place + 49] AS passage FROM places),
judged AS (
    SELECT doc_id, place, hex(passage[1:1]) AS byte,
        octet_length(passage) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM passages),
covered AS (
    SELECT doc_id, place, byte,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged),
runs AS (
    SELECT *, lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS continues
    FROM covered),
totals AS (
    SELECT doc_id, count(place) AS n_bytes,
        count(*) FILTER (removed) AS n_removed,
        count(*) FILTER (removed AND NOT continues) AS n_spans,
        string_agg(byte, '' ORDER BY place) FILTER (NOT removed) AS kept
    FROM (SELECT doc_id FROM texts) LEFT JOIN runs USING (doc_id)
    GROUP BY doc_id)
SELECT doc_id, n_bytes, n_removed, n_spans, sha256(unhex(coalesce(kept, ''))) AS kept_sha256
FROM totals
"""

_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(n - 3, 1)),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)),
reachable(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reachable.doc_id, links.other_id
    FROM reachable JOIN links ON links.doc_id = reachable.other_id)
SELECT doc_id, n_shingles, min(other_id) AS component_id
FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""

_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
phrases AS (
    SELECT item_id, least(len(words), 10) AS n,
        array_to_string(words[place:place + 9], ' ') AS phrase
    FROM (SELECT *, generate_subscripts(words, 1) AS place FROM items)
    WHERE place <= greatest(len(words) - 9, 1)),
stretches AS (
    SELECT doc_id, place, list(word) OVER ahead AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)),
candidates AS (
    SELECT doc_id, place, n, array_to_string(words[1:n], ' ') AS phrase
    FROM stretches JOIN (SELECT DISTINCT n FROM phrases) ON n <= len(words)),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + n)) AS hit
    FROM candidates JOIN phrases USING (n, phrase))
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
