SELECT token, count(*) AS occurrences
FROM (SELECT unnest(tokens) AS token FROM ${described_postings})
GROUP BY token
