SELECT id, url, num_comments, row_number() OVER (ORDER BY num_comments DESC, id) AS position
FROM submissions WHERE NOT is_self QUALIFY position <= 10000000
