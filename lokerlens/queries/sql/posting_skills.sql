SELECT DISTINCT row_id, term AS skill, skill_type, experience_group, education_min
FROM (
    SELECT row_id, experience_group, education_min, unnest(tokens) AS term
    FROM ${described_postings}
)
JOIN ${vocabulary_terms} USING (term)
WHERE vocab = 'skills'
