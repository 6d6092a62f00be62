WITH {{extract_scores}}
SELECT *, misinfo_score / nullif(total_score, 0) AS misinfo_ratio FROM ratios
