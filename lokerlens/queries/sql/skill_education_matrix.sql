SELECT
    skill,
    count(*) FILTER (education_min = 'Apa Saja') AS apa_saja,
    count(*) FILTER (education_min = 'SD') AS sd,
    count(*) FILTER (education_min = 'SMA/SMK') AS sma_smk,
    count(*) FILTER (education_min = 'D3') AS d3,
    count(*) FILTER (education_min = 'S1') AS s1,
    count(*) FILTER (education_min = 'S2') AS s2,
    count(*) FILTER (education_min = 'Unknown') AS "unknown",
    count(*) AS total
FROM ${posting_skills}
GROUP BY skill
