-- Vocabulary terms by how often they occur.
SELECT
    vocab,
    skill_type,
    row_number() OVER (PARTITION BY vocab, skill_type ORDER BY occurrences DESC, term)::INT
        AS skill_rank,
    term,
    occurrences
FROM ${requirement_token_counts} JOIN ${vocabulary_terms} ON token = term
