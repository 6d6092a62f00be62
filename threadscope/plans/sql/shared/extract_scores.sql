-- Gives scored: the extract rows that name a community; links: those of the files of all links; and their ratios.
scored AS (
    SELECT subreddit, contains(source_file, 'misinfo') AS in_flagged_file,
        nullif(regexp_extract(url, {{domain_pattern}}, 1), '') AS domain,
        if(regexp_full_match(score, '-?[0-9]{1,9}(\.0)?'), try_cast(score AS BIGINT), 0) AS score
    FROM link_extracts WHERE subreddit <> ''
),
links AS (SELECT * FROM scored WHERE NOT in_flagged_file),
ratios AS (
    SELECT subreddit,
        sum(if(domain IN (SELECT entry FROM lookup_lists WHERE list_name = 'flagged_domains'), score, 0))::BIGINT
            AS misinfo_score,
        sum(score)::BIGINT AS total_score
    FROM links GROUP BY subreddit
),
suspects AS (SELECT subreddit FROM ratios WHERE misinfo_score / nullif(total_score, 0) > 0.3),
top_flagged AS (
    SELECT subreddit, (row_number() OVER (ORDER BY sum(score) DESC, subreddit))::INTEGER AS position,
        sum(score)::BIGINT AS score
    FROM scored WHERE in_flagged_file GROUP BY subreddit QUALIFY position <= 100
)
