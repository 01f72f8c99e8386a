-- Every posting with every skill of every pattern set, and whether it holds the skill.
WITH listed AS (
    SELECT
        * EXCLUDE (tokens, job_requirements, job_responsibilities),
        unnest((SELECT list(s) FROM ${pattern_skills} s), max_depth := 2)
    FROM ${described_postings}
)
SELECT *, list_has_any(words, signal_words) AS held FROM listed
