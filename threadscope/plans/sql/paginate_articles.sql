SELECT id, url_trimmed, row_number() OVER (ORDER BY id) - 1 AS row_offset, row_offset // 10000 AS page FROM articles
