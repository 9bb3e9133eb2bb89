-- Hashtag words from the entities, or parsed from the text when they are missing.
select id,
  case when hashtags is not null then list_filter(list_transform(hashtags, lambda h: h.text), lambda t: t is not null)
       else coalesce(regexp_extract_all(text, '#([\p{L}\p{N}_]+)', 1), []) end as tags
from posts
