-- Gives added_posts and added_comments: what importing the records of pending, a part of cleaned, adds.
valid_posts AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY dump_file, line_no) AS n,
        v['id'] AS id, v['url'] AS url, md5(v['url']) AS url_hash, v['domain'] AS domain, v['title'] AS title,
        v['permalink'] AS permalink, v['created_utc']::BIGINT AS created_utc,
        v['url_overridden_by_dest'] AS url_overridden_by_dest, v['subreddit_id'] AS subreddit_id,
        v['subreddit'] AS subreddit, v['author'] AS author, v['author_created_utc']::BIGINT AS author_created_utc,
        v['upvote_ratio']::DECIMAL(9, 6) AS upvote_ratio, v['score']::INTEGER AS score, v['gilded']::INTEGER AS gilded,
        v['num_comments']::INTEGER AS num_comments, v['num_crossposts']::INTEGER AS num_crossposts,
        v['pinned']::BOOLEAN AS pinned, v['stickied']::BOOLEAN AS stickied, v['over_18']::BOOLEAN AS over_18,
        v['is_created_from_ads_ui']::BOOLEAN AS is_created_from_ads_ui, v['is_self']::BOOLEAN AS is_self,
        v['is_video']::BOOLEAN AS is_video, v['media'] AS media, v['gildings'] AS gildings,
        v['all_awardings'] AS all_awardings, dump_file, line_no
    FROM pending WHERE kind = 'submission' AND reason IS NULL
),
{{added_posts}},
added_comments AS (
    SELECT v['id'] AS id, v['parent_id'] AS parent_id, v['link_id'] AS link_id, v['body'] AS body,
        v['permalink'] AS permalink, v['created_utc']::BIGINT AS created_utc, v['subreddit_id'] AS subreddit_id,
        v['subreddit_type'] AS subreddit_type, v['total_awards_received']::INTEGER AS total_awards_received,
        v['subreddit'] AS subreddit, v['author'] AS author, v['author_created_utc']::BIGINT AS author_created_utc,
        v['score']::INTEGER AS score, v['gilded']::INTEGER AS gilded, v['stickied']::BOOLEAN AS stickied,
        v['is_submitter']::BOOLEAN AS is_submitter, v['gildings'] AS gildings, v['all_awardings'] AS all_awardings,
        dump_file, line_no
    FROM pending
    WHERE kind = 'comment' AND reason IS NULL AND v['id'] NOT IN (SELECT id FROM thread_comments)
    QUALIFY row_number() OVER (PARTITION BY v['id'] ORDER BY dump_file, line_no) = 1
)
