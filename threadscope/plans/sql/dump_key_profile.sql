WITH {{dump_records}}
SELECT kind, dump_file, field.key AS json_key,
    CASE WHEN field.type = 'VARCHAR' THEN 'string' WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(field.type) END AS json_type,
    count(*) AS n_records
FROM dump_objects, LATERAL json_each(j) AS field
GROUP BY ALL
