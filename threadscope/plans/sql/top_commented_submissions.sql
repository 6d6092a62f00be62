SELECT *, row_number() OVER (ORDER BY num_comments DESC, id) AS position FROM submissions QUALIFY position <= 500000
