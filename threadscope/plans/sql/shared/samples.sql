samples AS (
    SELECT per_mille, id, url IN (SELECT url_trimmed FROM articles) AS has_article
    FROM (SELECT *, unnest([1, 3, 9]) AS per_mille FROM submissions)
    WHERE ('0x' || md5('123' || id)[:8])::BIGINT / 2 ** 32 < per_mille / 1000
)
