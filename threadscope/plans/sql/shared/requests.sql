-- Needs entries with a column entry. Gives requests, which adds url, url_trimmed and the entry's domain.
requests AS (
    SELECT *, if(starts_with(entry, 'http'), entry, 'https://' || entry) AS url,
        trim(replace(regexp_replace(url, '^(http://)?(https://)?(www\.)?', ''), '/./', '/'), '/: ') AS url_trimmed,
        nullif(regexp_extract(entry, {{domain_pattern}}, 1), '') AS domain
    FROM entries
)
