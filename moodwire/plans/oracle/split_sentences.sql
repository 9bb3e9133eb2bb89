-- Sentences of kept posts' cleaned text, trimmed, empty ones dropped.
with kept as (
  select * from posts where is_retweet = false and lower(lang) = 'en'
), s as (
  select id, list_filter(list_transform(regexp_extract_all(replace(text, '#', ''), '[^.!?\n]+[.!?]*'),
           lambda p: regexp_replace(p, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g')),
           lambda p: p <> '') as sents
  from kept
), rows as (
  select id, (pos - 1)::int as position, sentence
  from (select id, unnest(sents) as sentence, generate_subscripts(sents, 1) as pos from s where len(sents) > 0)
)
select id, position, sentence from rows
