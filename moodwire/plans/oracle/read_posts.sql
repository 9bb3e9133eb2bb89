-- Landed posts as they are.
select id, author_id, created_at, arrival, lang, is_retweet, text, hashtags from posts
