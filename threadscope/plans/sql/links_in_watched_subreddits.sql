SELECT source_file, row_no, id, subreddit, url, score FROM link_extracts
WHERE NOT contains(source_file, 'misinfo')
  AND subreddit IN (SELECT entry FROM lookup_lists WHERE list_name = 'watched_subreddits')
