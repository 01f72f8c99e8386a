-- Each vocabulary's distinct terms with their deciding skill type.
SELECT vocab, term, min(skill_type) AS skill_type FROM skill_vocab GROUP BY ALL
