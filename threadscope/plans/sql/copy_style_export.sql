SELECT id, array_to_string([
    CASE WHEN cell IS NULL THEN '\N' WHEN regexp_matches(cell, '[,"\r]') THEN '"' || replace(cell, '"', '""') || '"'
        ELSE cell END
    FOR cell IN [replace(value, chr(10), '\n')
        FOR value IN [id, parent_id, author, author_created_utc::VARCHAR, score::VARCHAR, body]]
], ',') AS line
FROM thread_comments
