-- The skills of each pattern set with their words and types.
SELECT
    pattern_set,
    skill,
    min(pattern_id) AS skill_order,
    list(word) AS signal_words,
    list(skill_type) AS skill_types
FROM skill_patterns
GROUP BY ALL
