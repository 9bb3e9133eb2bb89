-- Scored posts averaged per account, and the accounts' means per keyword and day.
with lex as (
  select map_from_entries(list({'k': token, 'v': polarity})) as m from lexicon where token is not null and polarity is not null
), kept as (
  select row_number() over () as rid, * from posts where is_retweet = false and lower(lang) = 'en'
), terms as (
  select distinct tracker, term from (
    select tracker, lower(regexp_replace(unnest(string_split(tracker, ',')), '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g')) as term from trackers
  ) where term <> ''
), w as (
  select tracker, list_filter(string_split_regex(term, '\s+'), lambda x: x <> '') as words from terms
), tracked as (
  select distinct k.rid, w.tracker as keyword
  from kept k join w on list_has_all(
    list_distinct(coalesce(regexp_extract_all(lower(replace(k.text, 'İ', 'i' || chr(775))), '[\p{L}\p{N}_]+'), [])), w.words)
), s as (
  select rid, id, author_id, text, arrival,
    case when hashtags is not null then list_filter(list_transform(hashtags, lambda h: h.text), lambda t: t is not null)
         else coalesce(regexp_extract_all(text, '#([\p{L}\p{N}_]+)', 1), []) end as tags,
    coalesce(list_filter(list_transform(regexp_extract_all(replace(text, '#', ''), '[^.!?\n]+[.!?]*'),
      lambda p: regexp_replace(p, '^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g')), lambda p: p <> ''), []) as sents
  from kept
), x as (
  -- clamped polarity sum of each sentence, a negation flipping the next token
  select s.*, list_transform(list_transform(sents, lambda t: regexp_extract_all(lower(replace(t, 'İ', 'i' || chr(775))), '[\p{L}\p{N}]+')),
    lambda toks: least(greatest(coalesce(list_sum(list_transform(toks, lambda tok, i:
      coalesce(lex.m[tok], 0) * case when i > 1 and toks[i - 1] in ('not', 'no', 'never') then -1 else 1 end)), 0), -2), 2)) as xs
  from s cross join lex
), v as (
  select x.*, list_transform(xs, lambda xx: list_transform([0, 1, 2, 3, 4], lambda i: pow(2, 4 - abs(i - 2 - xx))::double)) as ws
  from x
), m as (
  select v.*, list_transform(ws, lambda wv: list_transform(wv, lambda e: e / list_sum(wv))) as ms from v
), rec as (
  select rid, id, author_id, text, tags, arrival,
    list_transform(sents, lambda t, i: {'text': t, 'index': (list_position(ms[i], list_max(ms[i])) - 1)::int, 'matrix': ms[i]}) as sentences
  from m
), scored as (
  select t.keyword, r.*,
    case when len(r.sentences) > 0 then list_sum(list_transform(r.sentences, lambda e: e.matrix[e.index + 1] * (e.index - 2))) / len(r.sentences) end as sentiment,
    case when len(r.sentences) > 0 then list_sum(list_transform(r.sentences, lambda e:
      e.matrix[1] * -2 + e.matrix[2] * -1 + e.matrix[3] * 0 + e.matrix[4] * 1 + e.matrix[5] * 2)) / len(r.sentences) end as weighted
  from rec r join tracked t using (rid)
), a as (
  select keyword, strftime(make_timestamp((epoch_us(arrival) // 60000000 + 1) * 60000000), '%Y%m%d') as day, author_id,
         count(*) as n, avg(sentiment) as sentiment, avg(weighted) as weighted
  from scored group by all
)
select keyword, day, sum(n)::bigint as posts, count(*) as accounts, avg(sentiment) as sentiment, avg(weighted) as weighted,
       max(n) / sum(n) as loudest_share
from a group by keyword, day
