SELECT * EXCLUDE (vocab) FROM ${ranked_terms} WHERE vocab = 'eda' AND skill_rank <= 20
